"""A generalised suffix automaton: a compact index of every substring of multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state groups substrings with the same end positions and links to their longest suffix in another state."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._link]
        for state, end_position in prefixes:
            while state > 0:
                self._ends[state].append(end_position)
                state = self._link[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._link) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_move(state, token)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_move(state, token)
        return new_state

    def _exact_move(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token, in linear time."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Return ``{(sequence_index, end): length}`` for occurrences of a match's suffixes of ``min_length`` or more."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            match_lengths = dict.fromkeys(self._ends[state], length) | match_lengths
            state = self._link[state]
            length = self._longest[state]
        return match_lengths
