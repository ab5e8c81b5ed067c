"""Ids joined from words equal the tokenizer's for the whole text."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowdeck.llm.tokens import WordEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ENCODERS, TOKENIZERS = {}, {}
for name in FILES:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ENCODERS[name], TOKENIZERS[name] = WordEncoder(path), Tokenizer.from_file(path)
    TOKENIZERS[name].encode_special_tokens = True

# Made up for the test: letters that change length or form when lowered, combining marks, white space of all kinds.
WORDS = st.text(st.sampled_from("abcdeEZéßÄİıǅǆȺſKσΣς \n\t.,'’s!_-01²½日ا́̇ ­\u0085<|>"), max_size=60)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(WORDS, st.text(max_size=40)), max_size=4))
def test_ids_equal_the_tokenizers(name, texts):
    whole = [TOKENIZERS[name].encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in ENCODERS[name].encode(texts)] == whole


@pytest.mark.parametrize("name", FILES)
def test_forgotten_words_are_found_again(name):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder.MOST_WORDS = 8
    texts = [None, "", *[f"Some words{k}, and\nothers{k}. élan some Words" for k in range(9)] * 2, "<|endoftext|> a  b "]
    whole = [TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == whole
    assert len(encoder.seen) < 20
