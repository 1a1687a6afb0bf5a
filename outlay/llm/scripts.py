"""Detection of Unicode scripts, such as Latin, Cyrillic or Hiragana."""

import sys
import unicodedata
from functools import cache

import numpy as np

_CHARS_PER_BATCH = 1 << 20


def script_shares(text: str) -> dict[str, float]:
    """Return each script's fraction of the letters in the full text, or {} if there are none."""
    script_names, script_ids = _build_script_table()
    counts = np.zeros(len(script_names), np.int64)
    for start in range(0, len(text), _CHARS_PER_BATCH):
        batch = text[start : start + _CHARS_PER_BATCH].encode("utf-32-le")
        counts += np.bincount(
            script_ids.take(np.frombuffer(batch, np.uint32)),
            minlength=len(script_names),
        )
    counts[0] = 0
    present_ids = np.flatnonzero(counts)
    return dict(
        zip(
            (script_names[i] for i in present_ids),
            (counts[present_ids] / counts.sum()).tolist(),
        )
    )


@cache
def _build_script_table() -> tuple[list[str], np.ndarray]:
    """Return script names and a lookup table from code point to script index (0 for non-letters).

    A letter's script is the first word of its Unicode name.
    """
    ids_by_name = {"": 0}
    script_ids = np.zeros(sys.maxunicode + 1, np.uint16)
    for letter in filter(str.isalpha, map(chr, range(len(script_ids)))):
        script = unicodedata.name(letter, "UNNAMED").partition(" ")[0]
        script_ids[ord(letter)] = ids_by_name.setdefault(script, len(ids_by_name))
    return list(ids_by_name), script_ids
