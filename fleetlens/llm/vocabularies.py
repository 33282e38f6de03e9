"""Vocabulary files for public tokenizers, read on the driver and broadcast to the executors."""

import base64
import os
from pathlib import Path

from fleetlens.session import register_module_by_value

register_module_by_value(__name__)

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Pre-tokenization pattern. A rank file's BPE merges apply only within each matched piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 * 2**20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines of a base64 token and its rank into a mapping from token to merge rank."""
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
