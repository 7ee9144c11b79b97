"""Encoding word by word gives the tokenizer's own ids."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm.encoding import encoder

PARTS = ["word", "Été", "本店", "don't", "x2", "7", " ", "  ", "\n", "\n\n", "\t", "\r\n", "　", ".", ",", "...", "?!", ")", "'s",
         "<|endoftext|>", "-", "é", "½"]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_those_of_the_whole_text(tokenizer, name, keeps_space):
    whole, own = Tokenizer.from_file(tokenizer(name)), encoder(tokenizer(name), keeps_space)

    @settings(max_examples=600, deadline=None)
    @given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
    def same(text):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    same()
