"""Fast path that encodes words of Latin letters directly with the tokenizer's model.

For short words, the tokenizers library spends most of its time on normalisation and pre-tokenization. When those
steps are known to map letters one by one without splitting a run, their output is precomputed once per letter.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from wattloom.llm.arrays import to_lists

Encoder = Callable[[pa.BinaryArray], pa.ListArray]

_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_WORDS_PER_CALL = 500
_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PER_CHARACTER_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}},
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def with_plain_word_fast_path(
    tokenizer: Tokenizer, tokenizer_json: str, fallback: Encoder
) -> Encoder:
    """Return an encoder that gives the same ids as `fallback`, calling it only for words needing the full pipeline."""
    config = json.loads(tokenizer_json)
    suffix = config["model"].get("end_of_word_suffix")
    if not suffix or suffix.isalpha() or not _is_per_character(config):
        return fallback
    letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(256))))
    char_map = [
        _normalize_letter(tokenizer, char) if char in letters else char
        for char in map(chr, range(256))
    ]
    vocabulary = config["model"]["vocab"]
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = WhitespaceSplit()

    def encode_line(line: str) -> np.ndarray:
        return np.array(
            model.encode_batch_fast(
                [line.translate(char_map)], add_special_tokens=False
            )[0].ids,
            np.int32,
        )

    def encode(pieces: pa.BinaryArray) -> pa.ListArray:
        words = pc.ascii_trim_whitespace(pieces.cast(pa.string()))
        is_plain = pc.match_substring_regex(words, f"^{_LETTER_PATTERN}+$").to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain)
        if not len(plain):
            return fallback(pieces)
        lines = pc.binary_join(
            to_lists(
                plain, np.append(np.arange(0, len(plain), _WORDS_PER_CALL), len(plain))
            ),
            " ",
        )
        ids = np.concatenate([encode_line(line) for line in lines.to_pylist()])
        word_ends = np.flatnonzero(is_word_end[ids])
        # A word whose last letter is out of vocabulary has no end-of-word token.
        if len(word_ends) != len(plain):
            return fallback(pieces)
        combined = pa.concat_arrays(
            [
                to_lists(ids, np.append(0, word_ends + 1)),
                fallback(pieces.filter(~is_plain)),
            ]
        )
        return combined.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    return encode


def _is_per_character(config: dict) -> bool:
    if not config.get("pre_tokenizer") or any(
        token["content"].isalpha() for token in config["added_tokens"]
    ):
        return False
    steps = (
        *_flatten_steps(config.get("normalizer")),
        *_flatten_steps(config["pre_tokenizer"]),
    )
    return all(
        any(supported.items() <= step.items() for supported in _PER_CHARACTER_STEPS)
        for step in steps
    )


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers") or step.get("pretokenizers") or ():
            yield from _flatten_steps(child)
    elif step:
        yield step


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str:
    """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
    normalized = (
        tokenizer.normalizer.normalize_str(letter)
        if tokenizer.normalizer is not None
        else letter
    )
    return "".join(
        part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )
