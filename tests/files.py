"""Reading back folders of part files written by the sinks."""

from __future__ import annotations

import glob
import os


def part_lines(folder: str) -> list[str]:
    """All lines of all part files of a folder (line feeds removed), in no particular order."""
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as handle:
            text = handle.read()
        lines.extend(text.split("\n")[:-1] if text else [])
    return lines


def records(folder: str) -> list[str]:
    """Whole text of each part file, concatenated."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as handle:
            out.append(handle.read())
    return out
