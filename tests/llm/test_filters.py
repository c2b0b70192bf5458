"""Quality rules, URL rules, languages, chat windows and personal data."""

import random
import re
import time
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from candlewick.llm import chat_windows, language_id, personal_data, quality_rules, url_filter


def test_quality_counts_and_verdicts(documents, prose):
    good = "the cat and the dog are in the house with " + prose(1, 40)
    rows = [(1, None), (2, "\n \n"), (3, good), (4, good + "\n" + good), (5, "a b\n\na b\n a b"), (6, "## $$ " * 30 + good), (3, good)]
    docs = documents(rows)
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert (got[1].n_words, got[1].kept, got[2].n_dup_lines) == (0, False, 0)
    assert got[3].kept and not got[3].base_failed and got[3].n_repeat_words == 0
    assert got[4].n_dup_lines == 1 and got[4].n_repeat_words == 100 and got[4].base_failed
    assert (got[5].n_words, got[5].word_chars, got[5].n_dup_lines) == (6, 6, 1)
    assert got[6].n_symbols == 120 and not got[6].kept
    kept = quality_rules.passing(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [3, 3]


def test_the_longest_fitting_url_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"),
                                   ("com", "/", "allow")], "host string, path string, verdict string")
    urls = {None: (None, "deny"), "shop.com/en/": (None, "deny"), "http://shop.com": (None, "deny"), "http://X.COM/?a": ("com/", "allow"),
            "http://a.shop.com/en/1": ("shop.com/en/", "block"), "http://www.shop.com/en/": ("www.shop.com/en/", "allow"),
            "http://shop.com/EN/": ("com/", "allow"), "http://a b.org/": (None, "deny"), "a://b://c.com/": (None, "deny")}
    pages = spark.createDataFrame([(u, "html") for u in urls], "url string, rule string")
    got = url_filter.judge_urls(pages, rules, default="deny", keep=["url"]).collect()
    assert {r.url: (r.rule, r.verdict) for r in got} == urls


def test_languages_of_texts_that_were_not_learnt(spark, documents):
    rng = random.Random(1)
    words = {"en": "the house and water with people under great light", "fr": "la maison et les gens avec une grande lumière"}
    text = lambda lang: " ".join(rng.choices(words[lang].split(), k=30))
    model = language_id.learn(spark.createDataFrame([(text(k), k) for k in words for _ in range(5)] + [(None, "en"), ("x", None)],
                                                    "text string, lang string"))
    rows = [(0, None), (1, "12 !?"), (2, text("en")), (3, text("fr").upper()), (4, "é" * 3000)]
    got = {r.doc_id: r for r in language_id.identify(documents(rows), *model).collect()}
    assert [got[k].lang_pred for k in range(4)] == ["und", "und", "en", "fr"]
    assert got[0].score == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_the_forward_algorithm_sums_all_segmentations(tokenizers_dir):
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as f:
        vocabulary = f.read()
    size = language_id._pieces(vocabulary)[0].get_piece_size()
    scorer = language_id.Scorer(vocabulary, np.random.default_rng(2).integers(0, 9, (size, 2)).astype(float))

    def total(rest):
        return 1.0 if not rest else sum(scorer.share[scorer.piece[rest[:k]]] * total(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in scorer.piece)

    np.testing.assert_allclose(scorer.words(["water", "earth"]), np.log([total("▁water"), total("▁earth")]))


def test_long_words_keep_finite_scores_however_much_was_learnt(tokenizers_dir):
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as f:
        vocabulary = f.read()
    size = language_id._pieces(vocabulary)[0].get_piece_size()
    counts = np.zeros((size, 2))
    counts[1000] = 1e13, 2e13
    scorer = language_id.Scorer(vocabulary, counts)
    lacking = "\U00010480"  # a letter of a script that the vocabulary doesn't cover
    assert lacking not in scorer.piece
    once, more = scorer.words([lacking])[0], scorer.words([lacking * 500])[0]
    np.testing.assert_allclose(more, once + 499 * np.log(scorer.unseen))
    mixed = ["water" * k for k in range(1, 30)]
    np.testing.assert_allclose(scorer.score([[w] for w in mixed]), [scorer.words([w])[0] for w in mixed])
    assert language_id.regex.findall(language_id.WORD, "a" * 500) == ["a" * 500]


def test_windows_keep_to_the_budget_and_give_every_turn_back(spark):
    # Turns made up for the test, with marks of the template and runs of backslashes in them.
    texts = ["hi", "</turn> ok", "<turn>x<turn:text>", "\\", "\\\\<\\turn", "", None, "long " * 40]
    turns = [(c, t, ("system" if t == 0 else "assistant" if t % 2 else "user"), texts[(c + t) % len(texts)]) for c in range(3) for t in range(40)]
    turns += [(1, 5, "assistant", "again"), (9, None, None, "no turn")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    budget = 1600
    windows = chat_windows.read_turns(chat_windows.format_windows(df, budget)).collect()
    assert len(windows) > 4 and all(len(w.formatted.encode()) <= budget for w in windows)
    assert all("system" in w.formatted for w in windows if w.conv_id != 9)
    got, learnt = defaultdict(list), defaultdict(list)
    for w in sorted(windows, key=lambda w: (w.conv_id, w.span.block or 0, w.span)):
        got[w.conv_id] += [(t.role, t.text) for t in w.turns]
        learnt[w.conv_id] += w.targets
    for conv in got:
        want = sorted((t or 0, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert sorted(got[conv]) == sorted((r, x) for _, r, x in want)
        assert sorted(learnt[conv]) == sorted(x for _, r, x in want if r == "assistant")


def test_history_reaches_over_blocks_of_turns(spark, monkeypatch):
    # Turns made up for the test.
    monkeypatch.setattr(chat_windows, "BLOCK_TURNS", 4)
    turns = [(1, t, "system" if t == 0 else "assistant" if t % 2 == 0 else "user", f"text {t}") for t in range(30) if t not in (13, 14, 15)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = sorted(chat_windows.format_windows(df, 1000).collect(), key=lambda w: w.span)
    said = [re.findall(r"text (\d+)", w.formatted) for w in windows]
    numbers, done = [str(t) for _, t, _, _ in turns], 0
    for w, found in zip(windows, said):
        own, repeated = found[w.n_repeated:], found[:w.n_repeated]
        assert own == numbers[done:done + len(own)]
        assert repeated == ([] if not done else list(dict.fromkeys(["0", *numbers[max(0, done - 2):done]])))
        done += len(own)
    assert done == len(turns) and len(windows) >= 8


def test_personal_data_is_found_and_masked(documents):
    # All made up: no address, card or number here belongs to anyone.
    text = "Mail a.b@mail.example.com or c@d. Host 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, tel +1 (555) 010-9999."
    docs = documents([(1, text), (2, None), (3, "nothing here, version 1.2.3"), (1, text)])
    accepted = personal_data.learn(docs)
    got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans if s.base] for r in personal_data.find_spans(docs, accepted).collect()}
    assert got == {1: [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                       ("phone", "+1 (555) 010-9999")], 2: [], 3: []}
    masked = personal_data.redact(docs, accepted)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and texts[2] is None and texts[3] == "nothing here, version 1.2.3"
    assert texts[1] == "Mail <email> or c@d. Host 10.0.0.256 and <ip>, card <card>, tel <phone>."


def test_loose_spans_are_told_from_look_alikes(documents):
    # All made up: addresses from ranges kept for documentation, and numbers that only look like addresses.
    real = [f"see 2001:0db8:0000:0000:0000:0000:0000:{k:04x} there" for k in range(20)]
    other = [f"see 10:20:30:40:50:60:70:{k} there" for k in range(10, 30)]
    mails = [f"mail a{k}@mail.example.com" for k in range(20)]
    accepted = personal_data.learn(documents(list(enumerate(real + other + mails))))
    assert [p.kind for p in personal_data.spans_of(real[0], accepted)] == ["ip"]
    assert personal_data.proposals(other[0]) and not personal_data.spans_of(other[0], accepted)


def plain_spans(text):
    """The fixed patterns as they are usually written, which take quadratic time."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(part) <= 255 for part in m[0].split("."))
                    or kind == "phone" and 8 <= len(digits) <= 15
                    or kind == "card" and 16 <= len(digits) <= 19 and not sum(
                        sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10):
                yield kind, *m.span()


def test_fixed_spans_equal_the_plain_patterns_and_long_runs_take_no_time():
    rng = random.Random(8)
    for _ in range(30_000):
        text = "".join(rng.choices(rng.choice(["a.@-", "1.2 ", "+1(23)- ", "ab1@. +%", "40 -1"]), k=rng.randint(1, 40)))
        assert [(p.kind, p.start, p.end) for p in personal_data.proposals(text) if p.base] == list(plain_spans(text)), text
    started = time.monotonic()
    for run in ("a", "1", "1.", "a.", "1 ", "+", "+1", "@", "a@", "(at)", "a(at)", "a-", "f:"):
        personal_data.proposals(f"1{run * (1_000_000 // len(run))}")
    assert time.monotonic() - started < 120


def test_secrets_are_found_and_checksums_left(documents):
    # Keys and checksums made up for the test.
    rng = random.Random(9)
    key = lambda size: "".join(rng.choices("0123456789abcdef", k=size))
    rows = [(k, f'so we set token = "{key(40)}" there') for k in range(40)] + [(100 + k, f"see commit {key(40)} there") for k in range(40)]
    rows += [(200 + k, f"a_rather_long_name_of_a_function_{k} mail a{k}@mail.example.com") for k in range(40)]
    accepted = personal_data.learn(documents(rows))
    found = [[p.kind for p in personal_data.spans_of(text, accepted) if not p.base] for _, text in rows]
    assert found == [["secret"]] * 40 + [[]] * 80


def test_estimated_truth_follows_the_labelers_that_agree():
    votes = np.array([[1, 1, 1], [1, 1, 0], [0, 0, 1], [0, 0, 0], [1, -1, 0]])
    truth = personal_data.estimate_truth(votes, np.array([50.0, 40, 40, 50, 5]))
    assert (truth[[0, 1, 4]] > 0.5).all() and (truth[[2, 3]] < 0.5).all()
