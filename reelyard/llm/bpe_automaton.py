"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe ("Constructing a BPE Tokenization DFA", 2024). It starts
with a single state that has a transition for every symbol. For each merge (u, v), a gadget adds a transition on uv
alongside every transition on u, with the same target as v. It then redirects u to a new copy of its previous target
that has no transition on v.

All transitions with the same label share a target, so the DFA is stored as one target state per token and one set of
disallowed tokens per state. A state that disallows v also disallows every token later formed by extending v to the
right. Tokens are numbered so that these form one interval, making each state a short sorted list of interval endpoints.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

_START = 0


class TokenAutomaton:
    """BPE tokenization DFA. Tokens are strings over the alphabet, and each merge concatenates two tokens."""

    def __init__(self, alphabet: Iterable[str], merges: Sequence[tuple[str, str]]):
        alphabet = list(alphabet)
        # For each token, count itself plus the tokens that the remaining merges form by extending it to the right.
        subtree_sizes = dict.fromkeys(
            [*alphabet, *(left + right for left, right in merges)], 1
        )
        if len(subtree_sizes) < len(alphabet) + len(merges):
            raise ValueError("A token is made by more than one merge")
        for left, right in reversed(merges):
            subtree_sizes[left] = (
                subtree_sizes.get(left, 0) + subtree_sizes[left + right]
            )

        self._states = [array("I")]
        self._targets = dict.fromkeys(alphabet, _START)
        self._numbers, next_number = {}, 0
        for symbol in alphabet:
            self._numbers[symbol], next_number = (
                next_number,
                next_number + subtree_sizes[symbol],
            )
        for left, right in merges:
            if left not in self._numbers or right not in self._numbers:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} comes before its parts are made"
                )
            self._add_gadget(left, right, subtree_sizes[right])
            subtree_sizes[left] -= subtree_sizes[left + right]
            self._numbers[left + right] = self._numbers[left] + subtree_sizes[left]

        # Map every token prefix to the longest token that it starts with.
        self._longest = {}
        for token in self._targets:
            longest = ""
            for prefix in (token[:length] for length in range(1, len(token) + 1)):
                longest = self._longest[prefix] = (
                    prefix if prefix in self._targets else longest
                )

    def _add_gadget(self, left: str, right: str, right_subtree_size: int) -> None:
        if left not in self._targets or self.step(self._targets[left], right) is None:
            return
        endpoints = self._states[self._targets[left]]
        low = self._numbers[right]
        high = self._numbers[right] + right_subtree_size
        low_idx = bisect_left(endpoints, low)
        high_idx = bisect_right(endpoints, high)
        new_endpoints = [
            end
            for end, is_outside in ((low, low_idx % 2 == 0), (high, high_idx % 2 == 0))
            if is_outside
        ]
        self._targets[left + right] = self._targets[right]
        self._targets[left] = len(self._states)
        self._states.append(
            endpoints[:low_idx] + array("I", new_endpoints) + endpoints[high_idx:]
        )

    def step(self, state: int, token: str) -> int | None:
        """Return the next state, or None if the state has no transition on the token."""
        if (
            token not in self._targets
            or bisect_right(self._states[state], self._numbers[token]) % 2
        ):
            return None
        return self._targets[token]

    def accepts(self, tokens: Iterable[str]) -> bool:
        """Return whether the tokens are exactly the BPE tokenization of their concatenation."""
        state = _START
        return all((state := self.step(state, token)) is not None for token in tokens)

    def tokenize(self, word: str) -> list[str]:
        """Return the tokens on the word's unique accepting path.

        Transitions are tried longest match first, with backtracking. Only one path reaches any position in the word,
        so no position is visited twice and the running time is linear.
        """
        longest = self._longest
        tokens = []
        states = [_START]
        pos = 0
        while pos < len(word):
            end = pos + 1
            while end < len(word) and word[pos : end + 1] in longest:
                end += 1
            token = longest[word[pos:end]]
            while (next_state := self.step(states[-1], token)) is None:
                while len(token) == 1:
                    token = tokens.pop()
                    states.pop()
                    pos -= len(token)
                token = longest[token[:-1]]
            tokens.append(token)
            states.append(next_state)
            pos += len(token)
        return tokens
