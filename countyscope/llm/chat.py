"""Chat transcripts as training windows with a token budget and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns of one conversation that are packed together; longer ones are packed in parts.
PART_TURNS = 256

_MARK = re.compile(r"<(\\*/?s>)")
_ESCAPED = re.compile(r"<\\(\\*/?s>)")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into the template's marks, so none is left in a text."""
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"<\1", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text starts.

    ``<s>``, the role, a line feed, the text, ``</s>``.  In a role, line feeds
    are written as two characters.
    """
    head = "<s>" + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + "</s>", len(head)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns in a formatted window."""
    line = {"\\\\": "\\", "\\n": "\n"}
    return [
        (re.sub(r"\\[\\n]", lambda m: line[m[0]], unescape(role)), unescape(text))
        for role, text in _TURN.findall(formatted)
    ]


def count_tokens(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``tokens``: the ids that each formatted turn takes, the template's marks included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The tokenizer file is read on the driver and sent along (1 to 2 MB).
    Tokenizers don't join letters to marks, and marks that meet between two
    turns never take more ids together than apart; so a window has at most as
    many ids as its turns have in all.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = turns.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        for batch in batches:
            texts = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())
            sizes = [
                len(tokenizer.encode(format_turn(role or "", text or "")[0], add_special_tokens=False).ids)
                for role, text in texts
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int32())], [*batch.schema.names, "tokens"])

    return turns.mapInArrow(count, "conv_id bigint, turn bigint, role string, text string, tokens int")


@dataclass
class _Packer:
    """Turns of one part of a conversation on their way into windows."""

    system: dict | None
    budget: int
    history: int
    turns: list[dict] = field(default_factory=list)
    sums: list[int] = field(default_factory=lambda: [0])
    first: int = 0

    def add(self, turn: dict) -> Iterator[dict]:
        """Take the next turn; gives the window that it doesn't fit into."""
        if turn["context"]:
            self._push(turn)
            self._forget()
            return
        start = self._context_start()
        room = self.budget - self._system_tokens(start)
        if self.first < len(self.turns) and self.sums[-1] - self.sums[start] + turn["tokens"] > room:
            yield self.window()
            self._forget()
        self._push(turn)

    def _forget(self) -> None:
        """Keep only the turns that the next window may repeat."""
        self.turns = self.turns[max(0, len(self.turns) - self.history) :]
        self.sums = [0]
        for turn in self.turns:
            self.sums.append(self.sums[-1] + turn["tokens"])
        self.first = len(self.turns)

    def _push(self, turn: dict) -> None:
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn["tokens"])

    def _system_tokens(self, start: int) -> int:
        return self.system["tokens"] if self._needs_system(start) else 0

    def _needs_system(self, start: int) -> bool:
        return self.system is not None and start < len(self.turns) and self.system["turn"] < (self.turns[start]["turn"] or 0)

    def _context_start(self) -> int:
        """First repeated turn: as many as the budget leaves room for."""
        start = max(0, self.first - self.history)
        while start < self.first and self.sums[-1] - self.sums[start] + self._system_tokens(start) > self.budget:
            start += 1
        return start

    def window(self) -> dict:
        start = self._context_start()
        shown = [self.system] * self._needs_system(start) + self.turns[start:]
        repeated = len(shown) - (len(self.turns) - self.first)
        out, loss, at = [], [], 0
        for k, turn in enumerate(shown):
            text, head = format_turn(turn["role"] or "", turn["text"] or "")
            if k >= repeated and turn["role"] == "assistant":
                loss.append([at + head, at + len(text) - len("</s>")])
            out.append(text)
            at += len(text)
        return {
            "text": "".join(out),
            "loss": loss,
            "n_turns": len(shown),
            "n_repeated": repeated,
            "n_tokens": sum(turn["tokens"] for turn in shown),
        }


_WINDOWS = (
    "conv_id bigint, part bigint, window int, text string, loss array<array<int>>, "
    "n_turns int, n_repeated int, n_tokens int"
)


def format_windows(
    conversations: DataFrame, tokenizer_path: str, budget: int = 1024, history: int = 2
) -> DataFrame:
    """Cut conversations into formatted windows of at most ``budget`` ids of a tokenizer.

    Turns are ordered by ``turn`` (null first), then role and text, so repeated
    rows stay.  Running sums of turn tokens choose the longest run of whole
    turns that fits; a single turn beyond the budget is a window by itself.
    A later window repeats the conversation's first system turn and up to
    ``history`` turns before its own, as far as the budget allows.

    Returns ``conv_id``, ``part`` and ``window`` (their order is that of the
    turns), ``text``, ``loss`` (ranges of characters: the texts of the
    window's own assistant turns), ``n_turns``, ``n_repeated`` (repeated turns
    at its start, never under the loss) and ``n_tokens``.  Null texts and
    roles are formatted as empty.

    Long conversations are dealt out in parts of ``PART_TURNS`` turn numbers,
    with the turns before a part as context, so no task has to hold or pack
    one whole; tasks stream over sorted rows.
    """
    turns = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
    turns = count_tokens(turns, tokenizer_path).withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    system = (
        turns.where("role = 'system' and turn is not null")
        .groupBy("conv_id")
        .agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("system"))
        .withColumnRenamed("conv_id", "system_of")
    )
    ahead = turns.where(F.pmod("turn", F.lit(PART_TURNS)) >= PART_TURNS - history)
    context = ahead.withColumn("part", F.col("part") + 1).withColumn("context", F.lit(True))
    rows = turns.withColumn("context", F.lit(False)).unionByName(context)
    rows = rows.join(system, F.col("conv_id").eqNullSafe(F.col("system_of")), "left").drop("system_of")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, packer, number = None, None, 0
        for batch in batches:
            out = []

            def put(window: dict) -> None:
                nonlocal number
                out.append({"conv_id": key[0], "part": key[1], "window": number, **window})
                number += 1

            for turn in batch.to_pylist():
                if key != (turn["conv_id"], turn["part"]):
                    if packer is not None and packer.first < len(packer.turns):
                        put(packer.window())
                    key, number = (turn["conv_id"], turn["part"]), 0
                    packer = _Packer(turn["system"], budget, history)
                for window in packer.add(turn):
                    put(window)
            yield _batch(out)
        if packer is not None and packer.first < len(packer.turns):
            yield _batch([{"conv_id": key[0], "part": key[1], "window": number, **packer.window()}])

    ordered = rows.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", F.desc("context"), "turn", "role", "text"
    )
    return ordered.mapInArrow(pack, _WINDOWS)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    whole, small = pa.int64(), pa.int32()
    types = [whole, whole, small, pa.string(), pa.list_(pa.list_(small)), small, small, small]
    names = ["conv_id", "part", "window", "text", "loss", "n_turns", "n_repeated", "n_tokens"]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back into one digest per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped
    text under the loss) and ``formatted_chars``.  Repeated turns are left out
    of the first two.  Digests are fed window by window, in order, so memory
    doesn't grow with a conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def close() -> dict:
            turns, turns_hash, chars, loss_hash, size = state
            return {
                "conv_id": current[0],
                "n_turns": turns,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_chars": chars,
                "loss_sha256": loss_hash.hexdigest(),
                "formatted_chars": size,
            }

        def table(rows: list[dict]) -> pa.RecordBatch:
            kinds = {"turns_sha256": pa.string(), "loss_sha256": pa.string()}
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array([r[n] for r in rows], kinds.get(n, pa.int64())) for n in names]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if state is not None:
                        out.append(close())
                    current, state = (row["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(row["text"])[row["n_repeated"] :]:
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for start, end in row["loss"]:
                    text = unescape(row["text"][start:end])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["text"])
            yield table(out)
        if state is not None:
            yield table([close()])

    ordered = windows.select("conv_id", "part", "window", "text", "loss", "n_repeated")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "part", "window")
    return ordered.mapInArrow(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
