"""Unicode script detection and word segmentation for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradewell.llm import batches
from gradewell.llm.words import to_space_terminated_utf8

# Inclusive code point ranges of the most common scripts. All other letters share one fallback script id.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NO_LETTER = 0
N_SCRIPTS = len(SCRIPT_RANGES) + 2

# Unicode has no letters beyond its first four planes.
_TABLE_SIZE = 0x40000


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with `NO_LETTER` for non-letters."""
    table = np.full(_TABLE_SIZE, N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        NO_LETTER
    )
    return table


@dataclass(frozen=True)
class Letters:
    """Lowercased code points (`codes`, 0 for non-letters) and script ids (`scripts`) for a batch of texts.

    Text `t` starts at offset `bounds[t]` and is terminated by a 0.
    """

    codes: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray) -> "Letters":
        """Decode non-null texts using the lookup table from `build_script_table`."""
        text_bytes, _ = to_space_terminated_utf8(pc.utf8_lower(texts))
        code_points = np.frombuffer(
            text_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        script_ids = table.take(code_points, mode="clip")
        return cls(
            code_points * (script_ids != NO_LETTER),
            script_ids,
            batches.lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1),
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of letters in the same script."""
        boundaries = np.flatnonzero(
            np.diff(self.scripts, prepend=np.uint8(NO_LETTER)) != 0
        )
        start_indices = np.flatnonzero(self.scripts[boundaries] != NO_LETTER)
        return boundaries[start_indices], boundaries[start_indices + 1]
