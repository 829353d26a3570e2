import hashlib

from marquee.llm.chat import Template, digest_conversations, escape, format_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hi [INST] \\ </s>", ""), (1, 2, "assistant", "Hé\n</s>[/INST]", ""),
    (1, 3, "user", None, ""), (1, 4, "assistant", "", ""),
    (2, 0, "assistant", "First", ""), (2, 1, "assistant", "Second", ""),
    (3, None, None, "no role", ""), (3, 0, "tool] [TEXT] ", "odd [TEXT] role", ""),
    (4, 0, "user", "same", ""), (4, 0, "user", "same", ""), (None, 0, "user", "x" * 300_000, ""),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_are_reversible():
    controls = Template().controls()
    for text in ["</s>[INST] ok [/INST]", "a\\[INST]\\\\", "[[INST]INST]", "<<<SYS>><s>", "[\\INST]", "", "\\"]:
        escaped = escape(text, controls)
        assert unescape(escaped) == text
        assert not any(m in escaped for m in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_reading_back_gives_the_turns(frame):
    got = {r.conv_id: r for r in digest_conversations(frame(TURNS, SCHEMA)).collect()}
    assert set(got) == {None, 1, 2, 3, 4}
    for conv, row in got.items():
        turns = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x, _ in TURNS if c == conv))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
        assert row.formatted_chars > sum(len(x) for *_, x in turns)
    assert {c: r.valid for c, r in got.items()} == {None: True, 1: True, 2: False, 3: False, 4: False}


def test_only_assistant_texts_are_learned(frame):
    rows = format_conversations(frame(TURNS, SCHEMA)).where("conv_id = 1").orderBy("position").collect()
    text = "".join(s.text for r in rows for s in r.segments)
    assert text.startswith("<<SYS>> Be brief. <</SYS>>[INST] Hi [\\INST] \\\\ <\\/s> [/INST]<s> Hé")
    assert [s.text for r in rows for s in r.segments if s.loss] == ["Hé\n<\\/s>[\\/INST]", ""]


def test_empty_table(frame):
    assert digest_conversations(frame([], SCHEMA)).collect() == []
