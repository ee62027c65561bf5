"""Source table definitions for the corpus, and tokenizer path resolution."""

from __future__ import annotations

import os
from pathlib import Path

from tallyhouse.sources.raw import Source

DOCUMENTS = Source(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Source("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Source("embeddings", "vec_id bigint, embedding array<float>, label int")
PAGES = Source("pages", "page_id bigint, url string, html string")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)
