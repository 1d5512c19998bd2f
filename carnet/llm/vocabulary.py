"""Tokenizer files of the ``tokenizers`` library, handed to tasks as text."""

from __future__ import annotations

import json
import os
import re

#: str.split() and \s also part words at these four, the library's patterns do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The file's JSON without truncation and padding."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    return json.dumps(definition | {"truncation": None, "padding": None}, ensure_ascii=False)


def special_strings(definition: str) -> re.Pattern:
    """Matches the added tokens, which the library takes out of a text before anything else."""
    added = sorted((x["content"] for x in json.loads(definition)["added_tokens"]), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else re.compile(r"((?!))")
