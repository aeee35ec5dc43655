"""A word-level suffix automaton for finding the spans of a text that are repeated in a set of passages."""

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the given passages, each weighted by its occurrence count.

    It is built in linear time, as in Blumer et al., "The Smallest Automaton Recognizing the Subwords of
    a Text" (1985), and has at most two states per word.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[bytes], int]]):
        self._moves: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        end_counts, last_state = {}, 0
        for passage_index, (words, count) in enumerate(passages):
            for word in words:
                last_state = self._extend(last_state, word)
                end_counts[last_state] = count
            # The index is a unique separator: it never equals a word, so matches cannot cross passages.
            last_state = self._extend(last_state, passage_index)
        self._repeated = self._longest_repeats(end_counts)

    def repeated_spans(
        self, words: Sequence[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal spans covered by sequences of at least ``min_words`` words that repeat in the passages.

        ``match_length`` is the matching statistic: the length of the longest match ending at the current word.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        repeat_lengths = self._repeated
        spans: list[tuple[int, int]] = []
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length >= min_words and repeat_lengths[state] >= min_words:
                start = end - min(match_length, repeat_lengths[state])
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans

    def _extend(self, last_state: int, word: Hashable) -> int:
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        new_state, state = len(transitions), last_state
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[last_state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        next_state = transitions[state][word]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[new_state] = next_state
            return new_state
        clone = len(transitions)
        transitions.append(transitions[next_state].copy())
        suffix_links.append(suffix_links[next_state])
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and transitions[state][word] == next_state:
            transitions[state][word] = clone
            state = suffix_links[state]
        suffix_links[next_state] = suffix_links[new_state] = clone
        return new_state

    def _longest_repeats(self, end_counts: dict[int, int]) -> list[int]:
        """Return, for each state, the length of its longest suffix that occurs at least twice."""
        suffix_links = self._link
        max_lengths = self._longest
        states_by_length = sorted(
            range(1, len(suffix_links)), key=max_lengths.__getitem__
        )
        occurrences = [end_counts.get(state, 0) for state in range(len(suffix_links))]
        for state in reversed(states_by_length):
            occurrences[suffix_links[state]] += occurrences[state]
        repeat_lengths = [0] * len(suffix_links)
        for state in states_by_length:
            repeat_lengths[state] = (
                max_lengths[state]
                if occurrences[state] > 1
                else repeat_lengths[suffix_links[state]]
            )
        return repeat_lengths
