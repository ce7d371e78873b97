"""Token ids put together from words equal those of whole texts, and few words need the whole tokenizer."""

import os
from types import SimpleNamespace

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tunestar.llm.packing import WordTokenizer

known = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of_whole_texts(texts):
    return [np.array(e.ids, "<u4").tobytes() for e in known.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet="abstzéÿßÀÉ÷šıİΣσ'.,$%*#&!?<|>\t\n\r\x0b\x1c\x85\xa0 ̧́१ªﬁ한中1"), max_size=5))
def test_ids_equal_those_of_whole_texts(texts):
    assert list(known.ids(texts)) == ids_of_whole_texts(texts)


def test_plain_words_do_not_need_the_whole_tokenizer():
    fresh, asked = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    whole = fresh.tokenizer

    def encode(words, **options):
        asked.extend(words)
        return whole.encode_batch_fast(words, **options)

    fresh.tokenizer = SimpleNamespace(model=whole.model, encode_batch_fast=encode)
    texts = ["Été à la plage, größer$$$ than rain.&&&", "it's 12 o'clock"]
    assert list(fresh.ids(texts)) == ids_of_whole_texts(texts)
    assert not {"été", "à", "plage", "größer", "rain"} & {word.strip(",.$&") for word in asked}
