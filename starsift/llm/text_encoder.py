"""Encoding a corpus with the ``tokenizers`` library, which sees each distinct word only once."""

import os
from functools import cached_property, partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starsift.llm.arrays import to_list_array
from starsift.llm.segments import SegmentEncoder, word_boundary_table

# Shows whether a tokenizer gives the same ids for a text as for its words one by one.
_PROBE_TEXT = "One two,  three.\nFour's (five) 6 7!\n\n\tÉé ño: end? x.\n\ny ...  z"

_STRINGS_PER_CALL = 256


class TextEncoder:
    """The content of a JSON tokenizer file. One that does not split at words gets whole texts."""

    def __init__(self, content: bytes):
        self._content = content

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, without added special tokens."""
        return self._by_segment(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so a thread pool in each would only fight over them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """For each id, whether the vocabulary marks it as the end of a word."""
        ids = self._tokenizer.get_vocab()
        marked = np.zeros(max(ids.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            marked[
                [number for token, number in ids.items() if token.endswith(suffix)]
            ] = True
        return marked

    @cached_property
    def _by_segment(self) -> SegmentEncoder:
        specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        cuts = word_boundary_table(specials)
        encoder = SegmentEncoder(
            cuts, self._in_runs if self._ends_word.any() else self._one_by_one
        )
        probe = [" ".join([_PROBE_TEXT, *specials, _PROBE_TEXT])]
        if encoder(pa.array(probe)) == self._one_by_one(probe):
            return encoder
        return SegmentEncoder(np.zeros_like(cuts), self._one_by_one)

    def _one_by_one(self, strings: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        results = map(encode, batched(strings, _STRINGS_PER_CALL))
        return pa.array(
            [each.ids for result in results for each in result], pa.list_(pa.int32())
        )

    def _in_runs(self, segments: list[str]) -> pa.ListArray:
        """Encode plain words as one text, at half the cost, and part the ids at the marks.

        Each word has a mark at least, so equal numbers prove that the marks are the right ones.
        """
        is_plain = np.array(
            [word[0] in " \n" and word[1:].isalpha() for word in segments]
        )
        runs = list(
            map("".join, batched(compress(segments, is_plain), _STRINGS_PER_CALL))
        )
        ids = self._one_by_one(runs).values.to_numpy()
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != is_plain.sum():
            return self._one_by_one(segments)
        others = self._one_by_one(list(compress(segments, ~is_plain)))
        places = (
            np.where(is_plain, len(others) + np.cumsum(is_plain), np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([others, to_list_array(ids, np.append(0, ends))]).take(
            places
        )
