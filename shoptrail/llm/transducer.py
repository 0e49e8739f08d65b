"""A byte-level BPE tokenizer compiled to a deterministic transducer for token counting.

The transducer chains three state machines: special-token matching, pre-tokenization and BPE
merging. Each buffers input until it has enough lookahead to emit it. The combined state space is
too large to enumerate, so transitions are compiled lazily on first use.
"""

import json
from functools import cache, lru_cache
from itertools import accumulate, pairwise, permutations
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

# Contraction suffixes that the byte-level pre-tokenizer splits into separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Sentinel that marks the end of the input text, or a pre-token boundary between stages.
_END = ""

# Above this many states, the transition cache is cleared before the next text. Only affects speed.
_MAX_STATES = 250_000


class State(NamedTuple):
    """The complete transducer state after consuming a prefix of the text."""

    special: str = ""  # Buffered prefix of a possible special token.
    run: str = ""  # Character class of the current pre-token.
    held: str = ""  # Whitespace or contraction prefix waiting for lookahead.
    unmerged: str = (
        ""  # Bytes of the current pre-token whose tokenization is not final yet.
    )


class _Transitions(dict):
    """A transition table row, mapping a character to the next row and the emitted token count."""

    __slots__ = ("machine", "state")

    def __missing__(self, character: str) -> tuple["_Transitions", int]:
        next_state, token_count = self.machine.step(self.state, character)
        self[character] = transition = (self.machine.row(next_state), token_count)
        return transition


class Transducer:
    """A token-counting transducer compiled from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        merges = config["model"]["merges"]
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._token_starts = _prefixes([*map("".join, pairs), *ByteLevel.alphabet()])
        self._specials = {token["content"] for token in config["added_tokens"]}
        self._special_starts = _prefixes(self._specials)
        self._token_ends = lru_cache(1 << 16)(self._merge)
        self._table: dict[State, _Transitions] = {}

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume ``text`` and return the resulting state and the number of tokens emitted."""
        if len(self._table) > _MAX_STATES:
            while self._table:
                self._table.popitem()[1].clear()
        row, token_count = self.row(state), 0
        for character in text:
            row, emitted = row[character]
            token_count += emitted
        return row.state, token_count

    def finish(self, state: State) -> int:
        """Return the number of tokens left to flush if the text ends in ``state``."""
        return self.row(state)[_END][1]

    def row(self, state: State) -> _Transitions:
        row = self._table.get(state)
        if row is None:
            row = self._table[state] = _Transitions()
            row.machine, row.state = self, state
        return row

    def step(self, state: State, character: str) -> tuple[State, int]:
        """Compute one transition by passing a character through all three stages."""
        special_prefix, run_class, pending, unmerged = state
        special_prefix, plain_chars, token_count = self._match_special(
            special_prefix, character
        )
        for plain_char in plain_chars:
            run_class, pending, output = _pre_tokenize_step(
                run_class, pending, plain_char
            )
            for symbol in output:
                unmerged, emitted = self._settle(unmerged, symbol)
                token_count += emitted
        return State(special_prefix, run_class, pending, unmerged), token_count

    def _match_special(self, prefix: str, character: str) -> tuple[str, list[str], int]:
        """Return the buffered prefix, the flushed plain characters and the special-token count."""
        if character == _END:
            return "", [*prefix, _END], 0
        prefix += character
        flushed = []
        while prefix and prefix not in self._special_starts:
            flushed.append(prefix[0])
            prefix = prefix[1:]
        return (
            ("", [*flushed, _END], 1)
            if prefix in self._specials
            else (prefix, flushed, 0)
        )

    def _settle(self, unmerged: str, symbol: str) -> tuple[str, int]:
        """Extend the current pre-token and return its pending bytes and finalized token count.

        The token covering the last byte can only start at an offset where the remaining bytes are
        a prefix of some token, and the bytes before that offset merge independently. Token
        boundaries shared by all such offsets are final: no later byte can change them.
        """
        if symbol == _END:
            return "", self._token_ends(unmerged).bit_count()
        unmerged += _classify_and_encode(symbol)[1]
        boundary_mask = -1
        for start in range(len(unmerged)):
            if unmerged[start:] in self._token_starts:
                boundary_mask &= self._token_ends(unmerged[:start])
        return unmerged[boundary_mask.bit_length() :], boundary_mask.bit_count()

    def _merge(self, pre_token: str) -> int:
        """Apply the BPE merges and return a bitmask marking the last byte of each token."""
        parts = list(pre_token)
        while candidates := [
            (self._ranks[pair], index)
            for index, pair in enumerate(pairwise(parts))
            if pair in self._ranks
        ]:
            index = min(candidates)[1]
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return sum(1 << (end - 1) for end in accumulate(map(len, parts)))


@lru_cache(1)
def compiled(definition: str) -> Transducer:
    """Return a cached transducer so that all tasks in this process share its transition table."""
    return Transducer(definition)


@lru_cache(1 << 16)
def _pre_tokenize_step(
    run: str, held: str, character: str
) -> tuple[str, str, tuple[str, ...]]:
    """Return the pre-tokenizer's next state and the characters and boundaries it emits."""
    char_class = _classify_and_encode(character)[0] if character != _END else None
    if held.startswith("'"):
        if char_class and held + character in _CONTRACTIONS:
            return "", "", (*held, character, _END)
        if char_class and held + character in _prefixes(_CONTRACTIONS):
            return "", held + character, ()
        run, output = (
            ("letter", ("'", _END, held[1])) if held[1:] else ("other", ("'",))
        )
    elif held and char_class == "space":
        return "", character, (held,)
    elif held and char_class is None:
        return "", "", (held, _END)
    elif held == " ":
        return char_class, "", (_END, held, character)
    else:
        output = (_END, held) if held else ()
    if char_class == run:
        return run, "", (*output, character)
    if char_class in (None, "space") or character == "'":
        return "", character, (*output, _END)
    return char_class, "", (*output, _END, character)


@cache
def _classify_and_encode(character: str) -> tuple[str, str]:
    """Return a character's class and its encoding in the byte-level alphabet.

    The class is inferred from the pre-tokenizer because Python may use a different Unicode version.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {"letter": "a", "number": "1", "space": "\n", "other": "!"}
    char_class = next(
        name
        for name, example in examples.items()
        if len(split(example + character)) == 1
    )
    return char_class, split(character)[0][0]


def _prefixes(words) -> set[str]:
    return {word[:end] for word in words for end in range(1, len(word) + 1)}


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled")
    special_tokens = [token["content"] for token in added_tokens]
    if (
        any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(token.split() != [token] for token in special_tokens)
        or any(inner in outer for inner, outer in permutations(special_tokens, 2))
    ):
        raise ValueError(
            "Special tokens must match as they are, and hold no space or each other"
        )
