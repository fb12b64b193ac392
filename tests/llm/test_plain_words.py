"""Test the plain-word fast path, which calls the tokenizer's model directly, against the full tokenizer."""

from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from wattloom.llm.plain_words import with_plain_word_fast_path
from wattloom.llm.token_ids import resolve_vocabulary_path


@pytest.fixture
def tokenizer():
    return Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))


def check_and_get_fallback_words(tokenizer, words):
    """Verify each word's token ids and return the words that fell back to the full tokenizer."""
    fallback_words = []

    def encode_reference(texts):
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    def encode_fallback(pieces):
        texts = pieces.cast(pa.string()).to_pylist()
        fallback_words.extend(texts)
        return pa.array(encode_reference(texts), pa.list_(pa.int32()))

    encode = with_plain_word_fast_path(tokenizer, tokenizer.to_str(), encode_fallback)
    assert encode(pa.array(words, pa.binary())).to_pylist() == encode_reference(words)
    return fallback_words


def test_only_latin_letter_words_use_fast_path(tokenizer):
    letters = [
        char for char in map(chr, range(256)) if char.isalpha() and char not in "ªµº"
    ]
    plain_words = [
        " Straße",
        "\n\x0bÉTÉ",
        *letters,
        *map("".join, product(letters, repeat=2)),
    ]
    fallback_words = [
        "",
        " ",
        " it's",
        "e\u0301",
        "ΟΔΟΣ",
        "a×b",
        "a1",
        "a\x1c",
        "<|endoftext|>",
    ]
    assert (
        check_and_get_fallback_words(
            tokenizer, [*fallback_words[:4], *plain_words, *fallback_words[4:], "end"]
        )
        == fallback_words
    )
    assert (
        check_and_get_fallback_words(tokenizer, ["plain"])
        == check_and_get_fallback_words(tokenizer, [])
        == []
    )


def test_multi_character_normalizer_disables_fast_path(tokenizer):
    tokenizer.normalizer = normalizers.Replace("our", "or")
    assert check_and_get_fallback_words(tokenizer, ["colour", "red"]) == [
        "colour",
        "red",
    ]


def test_added_word_token_disables_fast_path(tokenizer):
    tokenizer.add_tokens(["lou"])
    assert check_and_get_fallback_words(tokenizer, ["colour", "red"]) == [
        "colour",
        "red",
    ]
