from reelyard.llm.__main__ import main
from tests.support import read_rows


def test_save_option_writes_result_to_parquet(spark, sample_dir, tmp_path):
    main(
        [
            "boilerplate_lines",
            "--data",
            sample_dir,
            "--save",
            str(tmp_path / "stripped"),
        ]
    )

    assert spark.read.parquet(str(tmp_path / "stripped")).count() == len(
        read_rows(sample_dir, "documents")
    )
