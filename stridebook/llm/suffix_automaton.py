"""A generalised suffix automaton over sequences of symbols (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every substring of the input sequences. State 0 is the empty string.

    Each state represents the substrings that share a set of end positions. ``depth`` is the length
    of the longest one, and ``link`` is the suffix link to the state of the next shorter suffix.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.depth = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def follow(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        link = self.link
        depth = self.depth
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = link[state]
                length = depth[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def window_states(self, sequence: Iterable[int], size: int) -> Iterator[int]:
        """Yield the state of each ``size``-symbol window of a sequence already in the automaton."""
        state = 0
        for num_read, symbol in enumerate(sequence, 1):
            state = self.moves[state][symbol]
            while self.depth[self.link[state]] >= size:
                state = self.link[state]
            if num_read >= size:
                yield state

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._solid_target(last, symbol)
        new_state = self._add_state({}, 0, self.depth[last] + 1)
        state = last
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return a transition's target, cloning it if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1
