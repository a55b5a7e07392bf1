"""The digests that tables of documents and conversations return, column by column, against plain Python."""

import hashlib
import re
import zlib

from marquee.llm import chat
from marquee.session import Stages

SECRET_PATTERNS = [  # kind, pattern, group whose length counts, fewest characters
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_from_their_format(spark):
    # Made-up turns, some holding the control strings of chat templates.
    turns = {1: [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]"), ("user", None), ("assistant", "é\n\\")],
             2: [("system", "<|im_start|>"), ("user", ""), ("assistant", "")],
             3: [("user", "[INST]")], 4: [("assistant", "first"), ("assistant", "second")]}
    rows = [(conv, n, role, text) for conv, all_turns in turns.items() for n, (role, text) in enumerate(all_turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table, Stages(spark, "conversations")).collect()}
    assert sorted(got) == sorted(turns)
    for conv, all_turns in turns.items():
        learned = "".join(text or "" for role, text in all_turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (
            len(all_turns), _sha("".join(f"{role}\n{text or ''}\n" for role, text in all_turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), _sha(learned))
        assert got[conv].formatted_chars > sum(len(text or "") for _, text in all_turns)
