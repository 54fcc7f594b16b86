"""Stage-level logging and error reporting for multi-stage jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a job stage fails. Later stages are not run."""

    def __init__(self, stage: str):
        super().__init__(f"The job stopped in its {stage} stage")
        self.stage = stage


@contextmanager
def stage(name: str) -> Iterator[None]:
    log.info("Starting the %s stage", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name) from error
