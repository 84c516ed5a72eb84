"""Tokenizer file paths. Only the driver needs the files, since their contents are serialised with the tasks."""

import os
from pathlib import Path


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name
