"""Format conversations for training, each shared opening once.

Conversations that begin with the same turns are merged into prefix trees. A pack
is one such tree (or several small ones) as a single row of tokens, depth first:
a turn that many conversations share stands there once. Position ids count along
each conversation, and every turn carries the intervals of its ancestors' tokens,
the only ones before it that it may attend to.

A turn is written as ``<turn role>``, its text and ``</turn>``, each on lines of their own.
Where a text holds ``<turn`` or ``</turn`` itself, a backslash before it keeps it apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagecast.llm import byte_pairs
from stagecast.llm.prefix_tree import conversation_paths, turn_hashes
from stagecast.llm.shared import stored

TURN_SIZE = 24  # characters that the marks of a turn take, about
LEARNT_ROLE = "assistant"

LAYOUT = "conv_id long, pack long, place int, n_shared int, n_new int, from_turn long, from_hash long, from_other_hash long"
INTERVAL = "struct<start:int,end:int>"
PACK = (
    "pack long, token_ids array<int>, loss_mask array<boolean>, "
    f"turns array<struct<start:int,end:int,position:int,attends:array<{INTERVAL}>>>, "
    "conversations array<struct<conv_id:long,last_turn:int>>"
)
READ = "conv_id long, turns array<struct<role:string,text:string>>, learnt string, formatted_chars long"

WRITTEN_TURN = re.compile(r"<turn ((?:[^\\>\n]|\\.)*)>\n(.*?)\n</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash before whatever looks like a mark."""
    return re.sub(r"(\\*</?turn)", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*</?turn)", r"\1", text)


def _mark(role: str) -> str:
    return "<turn " + role.replace("\\", "\\\\").replace(">", "\\>").replace("\n", "\\n") + ">\n"


def _role(mark: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], mark)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(_role(role), unescape(text)) for role, text in WRITTEN_TURN.findall(formatted)]


def _lay_out(schema: pa.Schema, pack_size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal sorted conversations into packs, and tell how many turns each shares with the one before it in its pack."""
    pack, place, size = TaskContext.get().partitionId() << 32, 0, 0
    last: list[tuple[int, int, int]] = []
    for batch in batches:
        rows = []
        for conversation, path, turns in zip(*(batch.column(c) for c in ("conv_id", "path", "turns"))):
            fields = [path.values.field(i).to_pylist() for i in range(3)]
            path = list(zip(*fields))
            shared = next((i for i, (a, b) in enumerate(zip(last, path)) if a != b), min(len(last), len(path)))
            new = TURN_SIZE + sum(turn[2] + TURN_SIZE for turn in path[shared:])
            if place and size + new > pack_size:
                pack, place, size, shared = pack + 1, 0, 0, 0
                new = TURN_SIZE + sum(turn[2] + TURN_SIZE for turn in path)
            first = (turns[shared].as_py(), *path[shared][:2]) if shared < len(path) else (None, None, None)
            rows.append((conversation.as_py(), pack, place, shared, len(path) - shared, *first))
            place, size, last = place + 1, size + new, path
        if rows:
            yield pa.record_batch([pa.array(values, f.type) for values, f in zip(zip(*rows), schema)], schema=schema)


class _Pack:
    """One pack in the making. Turns are added depth first."""

    def __init__(self, pack: int, encode):
        self.pack, self.encode = pack, encode
        self.tokens: list[int] = []
        self.mask: list[bool] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.branch: list[int] = []  # the turns of the current conversation

    def add(self, conversation: int, n_shared: int, new: list[tuple[str, str]]) -> None:
        del self.branch[n_shared:]
        for role, text in new:
            start, position, attends = len(self.tokens), 0, []
            if self.branch:
                above = self.turns[self.branch[-1]]
                position = above["position"] + above["end"] - above["start"]
                attends = list(above["attends"])
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            for part, learnt in ((_mark(role), False), (escape(text), role == LEARNT_ROLE), ("\n</turn>\n", False)):
                ids = self.encode(part)
                self.tokens += ids
                self.mask += [learnt] * len(ids)
            self.branch.append(len(self.turns))
            self.turns.append({"start": start, "end": len(self.tokens), "position": position, "attends": attends})
        self.conversations.append({"conv_id": conversation, "last_turn": self.branch[-1] if self.branch else None})

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        values = (self.pack, self.tokens, self.mask, self.turns, self.conversations)
        return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)


def _write_packs(schema: pa.Schema, ranks: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by pack and place: for each conversation its layout, then its turns from the first new one on."""
    encode = byte_pairs.encoding(ranks.value).encode_ordinary
    pack, conversation, turns = None, None, []

    def finish() -> None:
        if conversation:
            conv_id, n_shared, n_new = conversation
            pack.add(conv_id, n_shared, turns[len(turns) - n_new :])  # of rows that are equal, only the later may be new

    for batch in batches:
        columns = ("pack", "conv_id", "n_shared", "n_new", "role", "text")
        for number, conv_id, n_shared, n_new, role, text in zip(*(batch.column(c).to_pylist() for c in columns)):
            if conv_id is None:
                turns.append((role, text))
                continue
            finish()
            conversation, turns = (conv_id, n_shared, n_new), []
            if pack is None or pack.pack != number:
                if pack:
                    yield pack.row(schema)
                pack = _Pack(number, encode)
    finish()
    if pack:
        yield pack.row(schema)


def pack_conversations(turns: DataFrame, byte_vocabulary: str, pack_size: int = 32_768) -> DataFrame:
    """Packs of the conversations in ``turns(conv_id, turn, role, text)``, of about ``pack_size`` characters each.

    ``token_ids`` are those of a whole pack and ``position_ids`` the tokens' places in their conversations.
    ``loss_mask`` is true for the assistants' texts. ``turns`` holds where each turn starts and ends, its first
    position, and the intervals of tokens before it that it attends to. ``conversations`` names those in the pack
    and the last turn of each.

    A conversation that is longer than a pack gets one of its own; none is cut. Turns are sorted as
    ``conversation_paths`` does. A null role or text counts as empty. Rows without a ``conv_id`` are left out, and
    so are further columns. An empty table gives no packs.
    """
    spark = turns.sparkSession
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *said)
    layout_schema, schema = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (LAYOUT, PACK))
    in_order = conversation_paths(turns).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    layout = stored(in_order.mapInArrow(partial(_lay_out, layout_schema, pack_size), LAYOUT), "chat-layout")

    # Only turns that the conversation before doesn't have are moved to the pack.
    first = F.struct("from_turn", "from_hash", "from_other_hash")
    key = F.struct("turn", "hash", "other_hash")
    new = turns.select("*", *turn_hashes()).join(layout.where("n_new > 0"), "conv_id").where(key >= first)
    new = new.select("pack", "place", F.lit(1).alias("after"), "turn", "hash", "other_hash", "role", "text")
    heads = layout.select("pack", "place", "conv_id", "n_shared", "n_new", F.lit(0).alias("after"))
    rows = heads.unionByName(new, allowMissingColumns=True).repartition("pack")
    rows = rows.sortWithinPartitions("pack", "place", "after", "turn", "hash", "other_hash")
    ranks = spark.sparkContext.broadcast(byte_pairs.read_ranks(byte_vocabulary))  # one vocabulary
    packs = rows.mapInArrow(partial(_write_packs, schema, ranks), PACK)
    positions = F.flatten(F.transform("turns", lambda t: F.sequence(t["position"], t["position"] + t["end"] - t["start"] - 1)))
    return packs.withColumn("position_ids", positions)


def _read(schema: pa.Schema, ranks: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_bytes = {i: token for token, i in ranks.value.items()}

    def text_of(ids: np.ndarray) -> str:
        return b"".join(map(token_bytes.__getitem__, ids.tolist())).decode()

    for batch in batches:
        for tokens, mask, turns, conversations in zip(*(batch.column(c) for c in ("token_ids", "loss_mask", "turns", "conversations"))):
            tokens, mask = tokens.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            turns, rows = turns.as_py(), []
            for conversation in conversations.as_py():
                last = turns[conversation["last_turn"]]
                seen = [slice(i["start"], i["end"]) for i in (*last["attends"], last)]
                ids, learnt = np.concatenate([tokens[s] for s in seen]), np.concatenate([mask[s] for s in seen])
                formatted = text_of(ids)
                edges = np.flatnonzero(np.diff(learnt, prepend=False, append=False))
                texts = [unescape(text_of(ids[low:high])) for low, high in edges.reshape(-1, 2)]
                said = [{"role": role, "text": text} for role, text in parse(formatted)]
                rows.append((conversation["conv_id"], said, "".join(texts), len(formatted)))
            yield pa.record_batch([pa.array(values, f.type) for values, f in zip(zip(*rows), schema)], schema=schema)


def read_conversations(packs: DataFrame, byte_vocabulary: str) -> DataFrame:
    """Every conversation of ``packs`` again, from nothing but the tokens that its last turn attends to.

    ``turns`` are its roles and texts, ``learnt`` the text under the loss mask, and ``formatted_chars`` its formatted length.
    """
    ranks = packs.sparkSession.sparkContext.broadcast(byte_pairs.read_ranks(byte_vocabulary))
    needed = packs.select("token_ids", "loss_mask", "turns", "conversations")
    return needed.mapInArrow(partial(_read, to_arrow_schema(StructType.fromDDL(READ)), ranks), READ)
