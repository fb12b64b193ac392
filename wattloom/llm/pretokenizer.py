r"""Split texts into the pieces matched by this pattern, using array operations instead of a regex engine:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is classified with a two-character lookahead. Each class maps to a transition function of a
small finite automaton. Function composition is associative, so a parallel prefix scan computes the state after
every character in a batch at once.
"""

import sys
from enum import IntEnum

import numpy as np
import pyarrow as pa
import tiktoken

from wattloom.llm.arrays import from_binaries, to_binaries


class CharClass(IntEnum):
    """Character classes that form the automaton's input alphabet."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LEADING_SPACE = 4  # a space followed by non-whitespace
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_APOSTROPHE = 6  # followed by s, t, m or d
    LONG_APOSTROPHE = 7  # followed by re, ve or ll


class State(IntEnum):
    """Automaton states, named for the characters that can extend the current piece."""

    OTHERS = 0
    LETTERS = 1
    NUMBERS = 2
    BLANKS = 3
    ANY_RUN = 4
    NOTHING = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


CONTRACTIONS = {
    CharClass.SHORT_APOSTROPHE: ("s", "t", "m", "d"),
    CharClass.LONG_APOSTROPHE: ("re", "ve", "ll"),
}


def code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, number, whitespace or other.

    Each Unicode version adds letters. The table is derived from tiktoken once per job, so it matches
    that library regardless of Python's Unicode version.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(sys.maxunicode + 1, CharClass.OTHER, np.uint8)
    for char_class, pattern in (
        (CharClass.LETTER, r"\p{L}"),
        (CharClass.NUMBER, r"\p{N}"),
        (CharClass.BLANK, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            char_class.name,
            pat_str=pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        char_classes[_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            char_class
        )
    return char_classes


def transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    run_state = State.OTHERS if char_class in CONTRACTIONS else State(char_class)
    if state == State.TWO_LETTERS:
        return State.ONE_LETTER, False
    if state == State.ONE_LETTER:
        return State.NOTHING, False
    if run_state <= State.BLANKS and state in (run_state, State.ANY_RUN):
        return run_state, False
    # Each character class has the same enum value as the state entered when it starts a new piece.
    return State(char_class), True


class Pretokenizer:
    """Pre-tokenizer backed by a lookup table of the automaton's transition functions and all their compositions."""

    def __init__(self, kinds: np.ndarray):
        self._kinds = kinds
        self._opens = np.array(
            [
                [transition(state, char_class)[1] for char_class in CharClass]
                for state in State
            ]
        )
        transitions = [
            tuple(transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        # Constant functions come first, so the id of a constant function equals its target state.
        functions = [*((state,) * len(State) for state in State), *transitions]
        for first in functions:
            for next_states in transitions:
                if (
                    composed := tuple(next_states[state] for state in first)
                ) not in functions:
                    functions.append(composed)
        function_ids = {function: index for index, function in enumerate(functions)}
        self._then = np.array(
            [
                [
                    function_ids[tuple(second[state] for state in first)]
                    for second in functions
                ]
                for first in functions
            ],
            np.min_scalar_type(len(functions)),
        )

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split valid UTF-8 texts, returning the pieces as byte slices and each text's offset into the pieces."""
        data, text_offsets = from_binaries(texts)
        is_lead_byte = (data & 0xC0) != 0x80
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_text_start = is_boundary[:-1][is_lead_byte]
        char_classes = self._classify(
            _code_points(data.tobytes()), np.append(is_text_start[1:], True)
        )

        # The first character of each text resets the automaton, regardless of the previous state.
        function_ids = np.where(
            is_text_start, char_classes, char_classes + len(State)
        ).astype(self._then.dtype)
        stride = 1
        while function_ids.max(initial=0) >= len(State):
            function_ids[stride:] = self._then[
                function_ids[:-stride], function_ids[stride:]
            ]
            stride *= 2
        is_boundary[:-1][is_lead_byte] = (
            is_text_start | self._opens[np.roll(function_ids, 1), char_classes]
        )
        piece_offsets = np.flatnonzero(is_boundary)
        return to_binaries(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _classify(self, code_points: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
        classes = self._kinds[code_points]
        is_whitespace = classes == np.uint8(CharClass.BLANK)
        run_ends = np.flatnonzero(
            is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_end
        )
        classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "),
            CharClass.LEADING_SPACE,
            CharClass.LAST_BLANK,
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for char_class, suffixes in CONTRACTIONS.items():
            for suffix in suffixes:
                positions = apostrophes
                for offset, letter in enumerate(suffix):
                    positions = positions[~is_text_end[positions + offset]]
                    positions = positions[
                        code_points[positions + offset + 1] == ord(letter)
                    ]
                classes[positions] = char_class
        return classes


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")
