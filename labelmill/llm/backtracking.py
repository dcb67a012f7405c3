"""Linear-time byte-pair encoding (BPE) that backtracks instead of applying merges.

Two tokens are compatible if encoding their concatenated bytes returns the same two tokens. Exactly one tokenization of
a text has all adjacent pairs compatible, and it is the one that merging by rank produces. The encoder therefore tries
the longest token first and backtracks when no compatible token remains. At most one such tokenization reaches any
position, so no position is visited twice.
"""

import math

import ahocorasick

#: Maximum number of token pairs in the compatibility cache, which is cleared when full.
MAX_CACHED_PAIRS = 500_000


class Merges:
    """BPE token ``ranks`` and the merge pair (``halves``) of each multi-byte token. Bytes are stored as Latin-1 text."""

    def __init__(self, ranks: dict[str, int], merge_pairs: dict[str, tuple[str, str]]):
        self.ranks, self.halves = ranks, merge_pairs

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Merges":
        """Derive the merge pairs in rank order. Tokens that are unreachable by merging get no pair."""
        merges = cls(
            {token.decode("latin-1"): rank for token, rank in ranks.items()}, {}
        )
        reachable = {token for token in merges.ranks if len(token) == 1}
        for token in sorted(merges.ranks, key=merges.ranks.get):
            for split_index in range(1, len(token)):
                left = token[:split_index]
                right = token[split_index:]
                if (
                    left in reachable
                    and right in reachable
                    and merges.stay_apart(left, right, until=merges.ranks[token])
                ):
                    merges.halves[token] = left, right
                    reachable.add(token)
                    break
        return merges

    def stay_apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` would cross the boundary between two adjacent tokens.

        Undoes their merges in reverse order and checks each pair of subtokens that was adjacent at the boundary.
        """
        ranks, merge_pairs = self.ranks, self.halves
        while ranks.get(left + right, math.inf) >= until:
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                until, left = ranks[left], merge_pairs[left][1]
            elif len(right) > 1:
                # Equal-rank merges apply left to right, so a cross-boundary merge also wins a tie with the right token.
                until = ranks[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False


class BacktrackingEncoder:
    """Finds all tokens in a piece with an Aho-Corasick automaton, then selects compatible ones from right to left."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._compatible: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        reachable = {
            token: token
            for token in merges.ranks
            if len(token) == 1 or token in merges.halves
        }
        self._next_shorter = {}
        for token in reachable:
            self._automaton.add_word(token, token)
            suffixes = (reachable.get(token[start:]) for start in range(1, len(token)))
            self._next_shorter[token] = next(filter(None, suffixes), None)
        self._automaton.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece as token ranks. A piece that is already in the vocabulary is encoded as a single token."""
        text = piece.decode("latin-1")
        ranks = self._merges.ranks
        if text in ranks:
            return [ranks[text]]
        longest_match_by_end = [None] * (len(text) + 1)
        # At each position the automaton reports the longest match first.
        for last_index, token in self._automaton.iter(text):
            if longest_match_by_end[last_index + 1] is None:
                longest_match_by_end[last_index + 1] = token

        token_stack, end = [], len(text)
        token = longest_match_by_end[end]
        while end:
            if token is None:
                rejected_token = token_stack.pop()
                end += len(rejected_token)
                token = self._next_shorter[rejected_token]
            elif not token_stack or self._fits(token, token_stack[-1]):
                token_stack.append(token)
                end -= len(token)
                token = longest_match_by_end[end]
            else:
                token = self._next_shorter[token]
        return [ranks[token] for token in reversed(token_stack)]

    def _fits(self, left: str, right: str) -> bool:
        is_compatible = self._compatible.get((left, right))
        if is_compatible is None:
            if len(self._compatible) >= MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[left, right] = self._merges.stay_apart(
                left, right
            )
        return is_compatible
