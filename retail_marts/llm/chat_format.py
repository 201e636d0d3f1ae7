r"""Chat formatting: records of many layouts become turns, and turns one training text.

A record is JSON. The hash of its known nested field paths selects a declarative mapping into turns
(role, text), whatever other fields it has: message lists go before single fields, and a system field
beside either is the first turn. The template writes an assistant's turn as
``<s>text</s>`` and any other as ``[INST]role\ntext[/INST]``. Inside roles and texts a backslash
goes before every backslash and after the first character of every control string, so formatted text reads back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where turns lie: in single ``fields``, each a role and the names whose texts it joins, and after them
    in a list of objects (``turns``, ``role``, ``text``)."""

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self, empty: bool = False) -> frozenset[str]:
        """The paths of a record of this layout, or of one whose list is ``empty``."""
        listed = {self.turns} if empty else {self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}
        return frozenset(name for _, names in self.fields for name in names) | (listed if self.turns else frozenset())

    def read(self, record: dict) -> list[dict]:
        found = [(role, "\n\n".join(str(record[n]) for n in names if record[n])) for role, names in self.fields]
        if self.turns:
            found += [(t.get(self.role), t.get(self.text)) for t in record[self.turns] or []]
        return [{"role": ROLES.get(role, role or ""), "text": text or ""} for role, text in found]


# The first that fits a record counts.
_SYSTEM = ((("system", ("system",)),), ())
LAYOUTS = [
    Layout(*names, fields=system)
    for names in (("messages", "role", "content"), ("conversations", "from", "value"), ("turns", "role", "text"), ("dialog", "speaker", "text")) for system in _SYSTEM
] + [
    Layout(fields=(*system, ("user", asked), ("assistant", (answer,))))
    for asked, answer in ((("instruction", "input"), "output"), (("instruction",), "output"), (("prompt",), "completion"), (("prompt",), "response"), (("question",), "answer"))
    for system in _SYSTEM
]


def field_paths(value, prefix: str = "") -> set[str]:
    """The nested field paths of a JSON value; the items of a list share theirs."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {prefix + k} | field_paths(v, f"{prefix}{k}.")}
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{prefix[:-1]}[].") for v in value))
    return set()


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_KNOWN = frozenset().union(*(layout.paths() for layout in LAYOUTS))
_BY_FINGERPRINT: dict[str, Layout | None] = {}


def layout_of(paths: set[str]) -> Layout | None:
    """The layout for records with these known paths, found once for each fingerprint. A list without
    turns counts only if no other layout is complete."""
    key = fingerprint(paths)
    if key not in _BY_FINGERPRINT:
        complete = [x for x in LAYOUTS if x.paths() <= paths]
        empty = [x for x in LAYOUTS if x.turns and x.paths(empty=True) <= paths and not any(p.startswith(f"{x.turns}[]") for p in paths)]
        _BY_FINGERPRINT[key] = next(iter(complete + empty), None)
    return _BY_FINGERPRINT[key]


def canonical_turns(record: str | None) -> list[dict] | None:
    """The turns of a JSON record; None if it is no JSON object or has no known layout."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    layout = layout_of(field_paths(value) & _KNOWN)
    return layout.read(value) if layout else None


_CONTROL = re.compile(r"([<\[])(?=/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<s>(?P<answer>.*?)</s>|\[INST\](?P<role>(?:[^\\\n]|\\.)*)\n(?P<text>.*?)\[/INST\]", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[dict]) -> tuple[str, list[dict]]:
    """The formatted text and the spans (code points) that count towards the loss."""
    out, spans, size = [], [], 0
    for turn in turns:
        text = escape(turn["text"])
        if turn["role"] == "assistant":
            spans.append({"start": size + 3, "end": size + 3 + len(text)})
            out.append(f"<s>{text}</s>")
        else:
            role = escape(turn["role"]).replace("\n", "\\\n")
            out.append(f"[INST]{role}\n{text}[/INST]")
        size += len(out[-1])
    return "".join(out), spans


def read_turns(text: str) -> list[dict]:
    """The turns that a formatted text was made from."""
    return [{"role": "assistant", "text": unescape(m["answer"])} if m["answer"] is not None else {"role": unescape(m["role"]), "text": unescape(m["text"])} for m in _TURN.finditer(text)]


def formatted(record: Column) -> Column:
    """``text`` and ``loss`` (spans) of each JSON record; both NULL where its layout is unknown."""

    def apply(records: pd.Series) -> pd.DataFrame:
        turns = [canonical_turns(r) for r in records]
        made = [(None, None) if t is None else format_turns(t) for t in turns]
        return pd.DataFrame({"text": pd.Series([m[0] for m in made], dtype=object), "loss": pd.Series([m[1] for m in made], dtype=object)})

    return F.pandas_udf(apply, "text string, loss array<struct<start:int,end:int>>")(record)


def read_back(text: Column, loss: Column) -> Column:
    """``turns`` and ``learned``, the unescaped text under the loss spans, from formatted text alone."""

    def apply(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": pd.Series([None if t is None else read_turns(t) for t in texts], dtype=object),
            "learned": pd.Series([None if t is None else "".join(unescape(t[s["start"]:s["end"]]) for s in ss) for t, ss in zip(texts, spans)], dtype=object)})

    return F.pandas_udf(apply, f"turns {TURNS}, learned string")(text, loss)
