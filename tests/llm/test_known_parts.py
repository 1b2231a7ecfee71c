"""Ids of words met before are reused, and stay right when they are forgotten in between."""

import os

import numpy as np
import pyarrow as pa
import pytest

from wattcast.llm import segments
from wattcast.llm.sentencepiece_ids import equal_parts
from wattcast.llm.token_files import Encoder


@pytest.mark.parametrize("known_bytes", [0, 60, 1 << 20])
def test_ids_equal_those_of_whole_texts(monkeypatch, known_bytes):
    monkeypatch.setattr(segments, "KNOWN_BYTES", known_bytes)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = Encoder(f.read(), 2)
    columns = [["a first text", None, ""], ["a  first\n text again", "été ☃ a"], [], ["again a first text", " x "]]
    for column in columns:
        found = list(encoder.arrays(pa.array(column, pa.string())))
        wanted = [[*encoder.own.encode(x or "", add_special_tokens=False).ids, 2] for x in column]
        assert [x.tolist() for x in found] == wanted


def test_other_ids_are_noticed_beside_a_part_of_other_length():
    ids, wanted = np.array([1, 2, 3, 4, 5, 6]), np.array([1, 2, 3, 9, 6])
    found = equal_parts(ids, np.array([1, 2, 1, 1, 1]), wanted, np.array([1, 1, 1, 1, 1]))
    assert found.tolist() == [True, False, False, False, True]


class CountingEncoder(Encoder):
    """Notes what is handed to the tokenizer."""

    def encode(self, texts):
        self.asked = [*getattr(self, "asked", []), *texts]
        return super().encode(texts)


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_of_another_encoder_are_not_encoded_again(monkeypatch, definition):
    text = pa.array(["the words of a sample, and of the corpus"])
    sample = Encoder(definition, 2)
    wanted = [x.tolist() for x in sample.arrays(text)]
    encoder = CountingEncoder(definition, 2, sample.known.earliest())
    assert [x.tolist() for x in encoder.arrays(text)] == wanted
    assert not hasattr(encoder, "asked")
    monkeypatch.setattr(segments, "KNOWN_BYTES", 60)
    few = sample.known.earliest()
    assert 0 < few.parts.nbytes <= 60 and len(few.bounds) == len(few.parts) + 1
    assert [x.tolist() for x in Encoder(definition, 2, few).arrays(text)] == wanted


def test_a_word_is_encoded_once_whatever_sign_follows(definition):
    encoder = CountingEncoder(definition, 2)
    list(encoder.arrays(pa.array(["some words words, words. words! words\nwords"])))
    assert "".join(encoder.asked).count(" words") == 1


def test_cuts_at_signs_leave_ids_as_they_are(definition):
    encoder = Encoder(definition, 2)
    # Made up for the test: signs, spaces and the tokenizer's own end marker in all orders.
    bits = ["a", "Word", "'s", "'", ",", ".", "\n", " ", "  ", "<|endoftext|>", "<|", "|>", "7", "é", "_", "$$", "\t", "\u00a0", "?!"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(bits, 12)) for _ in range(5000)]
    wanted = [[*x.ids, 2] for x in encoder.own.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.arrays(pa.array(texts))] == wanted
