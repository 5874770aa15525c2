"""Pieces of a SentencePiece model file, read by path and sent to tasks as plain lists."""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

MODEL_FILE = "piece_bpe_32k.model"
#: SentencePiece writes a space as this character.
SPACE_MARK = "▁"


class Pieces(NamedTuple):
    """Normal pieces by id (None for control and byte pieces), with spaces as spaces, and the ids of the 256 bytes."""
    texts: tuple[str | None, ...]
    byte_ids: tuple[int, ...]


@lru_cache(maxsize=2)
def read_pieces(path: str | None = None) -> Pieces:
    """The vocabulary of a model file; by default ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts, byte_ids = [], {}
    for i in range(model.get_piece_size()):
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
        texts.append(None if special else model.id_to_piece(i).replace(SPACE_MARK, " "))
    return Pieces(tuple(texts), tuple(byte_ids.get(b, 0) for b in range(256)))
