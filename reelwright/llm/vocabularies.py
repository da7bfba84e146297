"""Readers for the vocabulary files of public tokenizers. Files are read on the driver."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WORD_START_PREFIX = "▁"
_CONTINUATION_PREFIX = "##"


class WordPieces(NamedTuple):
    """A subword vocabulary split into word-initial and continuation pieces."""

    initial: list[str]
    continuing: list[str]


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def read_byte_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
    rows = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def read_word_pieces(path: str | Path) -> WordPieces:
    """Read text pieces from a SentencePiece ``.model`` or a WordPiece (``##``) vocabulary file."""
    if Path(path).suffix != ".model":
        pieces = Path(path).read_text(encoding="utf-8").split()
        return WordPieces(
            _filter_unprefixed_pieces(pieces, _CONTINUATION_PREFIX),
            _extract_prefixed_pieces(pieces, _CONTINUATION_PREFIX),
        )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    return WordPieces(
        _extract_prefixed_pieces(pieces, _WORD_START_PREFIX),
        _filter_unprefixed_pieces(pieces, _WORD_START_PREFIX),
    )


def _extract_prefixed_pieces(pieces: list[str], prefix: str) -> list[str]:
    return [piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)]


def _filter_unprefixed_pieces(pieces: list[str], prefix: str) -> list[str]:
    return [piece for piece in pieces if not piece.startswith(prefix)]
