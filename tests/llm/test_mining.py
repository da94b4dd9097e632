"""Languages, shared conversation beginnings and phrases against brute force on small rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fleetlens.llm.dialogues import prefix_trie, turn_sequences, with_shared_openings
from fleetlens.llm.languages import CrossParser, LanguageModel, phrase_counts, predict_languages, train_languages
from fleetlens.llm.phrases import longer_occurrences, mine_phrases, weakest_cut, word_occurrences

# Word lists for made-up texts.
SPANISH = "el la los perro gato casa corre duerme grande pequeño mañana noche siempre nunca agua fuego".split()
ENGLISH = "the a this dog cat house runs sleeps large small tomorrow night always never water fire".split()


def _longest_matches(word: str, known: list[str]) -> int:
    """Phrases of one word, found by searching the known words."""
    text, at, count = f" {word} ", 0, 0
    while at < len(text):
        n = 1
        while at + n < len(text) and any(text[at:at + n + 1] in f" {k} " for k in known):
            n += 1
        at, count = at + n, count + 1
    return count


def test_phrases_of_a_text_are_longest_matches():
    random.seed(3)
    known = ["abra", "cadabra", "barca", "rad"]
    words = ["".join(random.choice("abcdrx") for _ in range(random.randint(1, 9))) for _ in range(200)]
    texts = [" ".join(words), "", "12 ... 7", "ABRA,cadabra!"]
    got = phrase_counts(texts, [CrossParser(tuple(known))])[:, 0]
    assert got.tolist() == [sum(_longest_matches(w, known) for w in words), 0, 0, 2]


def test_long_runs_of_letters_are_read_whole():
    parser = CrossParser(("ab",))
    assert phrase_counts(["x" * 5000 + " ab"], [parser])[0, 0] == 5000 + 2 + 1


def test_languages_of_unseen_texts(spark):
    random.seed(4)
    rows = [(i, " ".join(random.choices(words, k=12)), lang) for i, (words, lang) in
            enumerate([(SPANISH, "es"), (ENGLISH, "en")] * 40)]
    odd = [(100, None, "es"), (101, "", None), (102, "123 -- 4", "en"), (103, "THE DOG SLEEPS", None), (103, "perro\n", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string").withColumn("score", F.lit("other"))
    model = train_languages(docs.filter("doc_id < 40"))
    found = predict_languages(docs, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["lang_pred"] == r["lang"] for r in found if 40 <= r["doc_id"] < 100)
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found if r["doc_id"] >= 100) == [
        (100, "und"), (101, "und"), (102, "und"), (103, "en"), (103, "es")]
    untrained = train_languages(docs.filter("lang is null"))
    assert untrained == LanguageModel((), ()) and predict_languages(docs, untrained).first()["lang_pred"] == "und"


def _trie(rows):
    """All nodes of the rebuilt conversations, from every beginning of every one."""
    conversations = defaultdict(list)
    for c, turn, role, text in rows:
        role, text = role or "", text or ""
        digest = hashlib.md5(f"{len(role)}:{role}:{text}".encode()).digest()
        conversations[c].append((turn is not None, turn or 0, role, digest, text))
    own = {c: [(role, text) for *_, role, _, text in sorted(v)] for c, v in conversations.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        whole = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
        ends[whole].append(c)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * words
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def test_trie_matches_all_beginnings(spark):
    random.seed(5)
    # Made-up chat turns from few words, so that conversations share beginnings.
    rows = [(c, t, random.choice(["user", "assistant", None]), random.choice(["yes", "no way\x0bout", "", None]))
            for c in range(300) for t in range(random.randint(1, 5))]
    rows += [(40, t, "user", "go on") for t in range(60)] + [(c, 0, "user", "same") for c in range(5000, 5600)]
    rows += [(7, None, "user", "first"), (7, 2, "user", "again"), (7, 2, "user", "again")]
    table = spark.createDataFrame(rows + [(None, 0, "user", "of no conversation")],
                                  "conv_id bigint, turn bigint, role string, text string").withColumn("path", F.lit(1))
    sequences = with_shared_openings(turn_sequences(table))
    for turns_per_task in (30, 100_000):
        got = prefix_trie(sequences, turns_per_task).collect()
        assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == _trie(rows)
    assert prefix_trie(sequences.limit(0)).count() == 0


def _phrases(rows, fewest, best):
    """Scores of all frequent phrases of two and three words, counted one by one."""
    found, n, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, lowered = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            found[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        held = {p[i:i + 2] for p, a in frequent.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i:i + 2]]}
        ranked = []
        for p in frequent.keys() - held:
            score, k = min((10**6 * f[p]**2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


def test_phrases_match_counting_them_all(spark):
    random.seed(6)
    words = ["New", "york", "city", "ÉTÉ", "é", "a", "x\x1fy", "new york"]
    marks = [" ", " ", " ", "\t ", ", ", "\n", "\x0b", "."]
    rows = [(random.choice(["en", "fr", None]), "".join(random.choices(words)[0] + random.choices(marks)[0] for _ in range(40)))
            for _ in range(60)]
    rows += [("en", None), ("en", ""), ("de", "...")] + [("es", "hola hola hola")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("word", F.lit(1))
    for best in (5, 2000):
        got = sorted(tuple(r) for r in mine_phrases(docs, fewest=6, best=best).collect())
        assert got == _phrases(rows, 6, best)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_no_row_of_a_block_lists_its_words_or_phrases(spark):
    docs = spark.createDataFrame([("x", "a b a b c. a b")], "lang string, text string")
    words = word_occurrences(docs)
    found = words.filter("number is not null")
    assert sorted((r["word"], r["times"]) for r in found.collect()) == [("a", 3), ("b", 3), ("c", 1)]
    pairs = longer_occurrences(words, found.filter("times > 1").withColumn("id", F.ascii("word").cast("bigint")))
    assert sorted((r["first"], r["last"], r["times"]) for r in pairs.filter("number is not null").collect()) == [
        (97, 98, 3), (98, 97, 1)]
    for frame in (words, pairs):
        assert frame.filter("places is not null").count() == 1
        assert not any(kind.startswith("array") for _, kind in frame.dtypes)


def test_scores_of_frequent_phrases_stay_exact(spark):
    """Products of the counts pass 64 bits."""
    a, heads, tails = 5 * 10**9, [7 * 10**9, 6 * 10**9], [5 * 10**9 + 1, 6 * 10**9]
    counts = spark.createDataFrame([(a, heads, tails)], "a bigint, heads array<bigint>, tails array<bigint>")
    score, k = min((10**6 * a * a // (heads[k] * tails[1 - k]), k) for k in (0, 1))
    assert counts.select(weakest_cut()).first()[0] == (score, k, heads[k], tails[1 - k])
