"""Conversation trees, chat packs and token alignment against brute force. All texts and chat turns are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from stagecast.llm import alignment, byte_pairs, chat_packs, prefix_tree

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TURNS = "conv_id long, turn long, role string, text string"


def made_up_conversations(n: int, seed: int = 1) -> dict[int, list[tuple[str, str]]]:
    """Few openings, many equal conversations, and one long one."""
    draw = random.Random(seed)
    found = {}
    for i in range(n):
        length = draw.choice([1, 2, 3, 5])
        found[i * 7] = [(["user", "assistant"][d % 2], f"turn {draw.choice('aab')}" * d) for d in range(length)]
    found[3] = [("user", str(d)) for d in range(300)]
    return found


def turn_rows(conversations: dict) -> list[tuple]:
    return [(c, i, role, text) for c, said in conversations.items() for i, (role, text) in enumerate(said)]


def brute_force_tree(conversations: dict) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
        ends[tuple(said)].append(c)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (
            min(own),
            len(node),
            min(members[node[:-1]]) if node else -1,
            len(own),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


@pytest.mark.parametrize("shard_turns", [1, 40, 100_000])
def test_prefix_tree_equals_brute_force(spark, shard_turns):
    conversations = made_up_conversations(400)
    turns = spark.createDataFrame(turn_rows(conversations), TURNS).repartition(5)
    paths = prefix_tree.conversation_paths(turns).select("conv_id", "path")
    silent = paths.where("conv_id = 3").selectExpr("-1L AS conv_id", "slice(path, 1, 0) AS path")
    found = prefix_tree.prefix_tree(paths.union(silent), shard_turns).collect()
    expected = brute_force_tree(conversations | {-1: []})
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == expected


def test_prefix_tree_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "lost"), (2, None, "", "")]
    turns = spark.createDataFrame(rows, TURNS)
    nodes = prefix_tree.prefix_tree(prefix_tree.conversation_paths(turns)).orderBy("depth").collect()
    assert [(r.depth, r.conv_id, r.n_convs, r.n_children) for r in nodes] == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 1), (3, 1, 1, 0)]
    assert prefix_tree.prefix_tree(prefix_tree.conversation_paths(turns.limit(0))).count() == 0


def test_packs_give_conversations_back_and_hold_shared_turns_once(spark):
    conversations = made_up_conversations(200)
    marks = ["</turn>", "\\</turn>", "a\n</turn>\n<turn user>\nb", "\\", "<turn", "\\\\<turn x\\", "", "▁ 🙂\x00 <|endoftext|>"]
    for i, text in enumerate(marks):
        conversations[-i - 1] = [("user", text), ("assistant", text), (f"odd\\>\n{text}", text), ("assistant", "")]
    turns = spark.createDataFrame(turn_rows(conversations), TURNS).repartition(5)
    packs = chat_packs.pack_conversations(turns, BYTES, pack_size=4_000)
    found = chat_packs.read_conversations(packs, BYTES).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == conversations and len(found) == len(conversations)
    for row in found:
        assert row.learnt == "".join(text for role, text in conversations[row.conv_id] if role == "assistant")
    packs = packs.collect()
    assert len(packs) > 2
    for pack in packs:
        assert len(pack.token_ids) == len(pack.position_ids) == len(pack.loss_mask)
        for turn in pack.turns:  # a turn comes right after all that it attends to
            seen = sum(i.end - i.start for i in turn.attends)
            assert turn.position == seen == pack.position_ids[turn.start] and all(i.end <= turn.start for i in turn.attends)
    together = chat_packs.pack_conversations(turns, BYTES, pack_size=10**9)
    assert sum(len(p.turns) for p in together.collect()) < len(turn_rows(conversations)) / 2


def test_packs_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "lost"), (2, None, None, None), (2, 0, "user", "a")]
    turns = spark.createDataFrame(rows, TURNS)
    found = chat_packs.read_conversations(chat_packs.pack_conversations(turns, BYTES), BYTES)
    said = {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()}
    assert said == {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")]}
    assert chat_packs.pack_conversations(turns.limit(0), BYTES).count() == 0


def brute_force_alignment(texts: list) -> list[tuple]:
    """Straight from the definition, with the vocabularies' own libraries on whole texts."""
    first, second = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    token_bytes = {i: token for token, i in byte_pairs.read_ranks(BYTES).items()}

    def piece_bytes(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def ends(parts: list[bytes]) -> list[int]:
        return [sum(map(len, parts[: i + 1])) for i in range(len(parts))]

    rows, links = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a, bytes_b = [token_bytes[i] for i in a], [piece_bytes(i) for i in b]
        own = Counter()
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((0, 0, 0, ""))
        else:
            ends_a, ends_b, groups, low = ends(bytes_a), ends(bytes_b), [], 0
            for cut in sorted({*ends_a} & {*ends_b}):
                in_a = [i for i, end in zip(a, ends_a) if low < end <= cut]
                in_b = [i for i, end in zip(b, ends_b) if low < end <= cut]
                groups.append(",".join(map(str, in_a)) + "|" + ",".join(map(str, in_b)))
                own.update((i, k) for i in in_a for k in in_b)
                low = cut
            rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    count = Counter(pair for own in links for pair in own)
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [
        (*row[:3], own.total(), sum(n for p, n in own.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in own.items()), row[3])
        for row, own in zip(rows, links)
    ]


def test_alignment_equals_brute_force(spark):
    draw = random.Random(2)
    odd = " \n\t\r\x0b\x1c\x85\xa0\u3000 ab'sé中🙂12_-;{ﬁ\x00"
    texts = ["".join(draw.choice(odd) for _ in range(draw.randrange(1, 14))) for _ in range(400)]
    texts += [" ".join(draw.choice(["stone", "river", "Überlauf", "x=1;"]) for _ in range(60)) for _ in range(300)]
    texts += [None, "", " ", "a ▁ b", "<|endoftext|> <s>", "<0x41>", "x" * 3_000, "the " * 3_000, texts[0], texts[400]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = alignment.align_tokenizers(docs, BYTES, PIECES).orderBy("doc_id").collect()
    assert [tuple(row[1:]) for row in found] == brute_force_alignment(texts)
    assert alignment.align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0
