"""Tokenizer file loading."""

import os
from pathlib import Path

_MAX_FILE_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.

    The file size is capped because its contents are broadcast, so that executors need no local copy.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is larger than {_MAX_FILE_BYTES} bytes")
    return file.read_bytes()
