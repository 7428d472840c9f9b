"""Toxicity and quality scores on documents made up for the test, and the counts of the compression rules."""

import random
import re
import string

import zstandard

from harvestry.llm import quality, quality_rules, toxicity
from tests.llm.rows import documents, frame, prose

RUDE = "idiot moron grubwit snarfle clown".split()  # two of them are in no word list


def rude(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 60).split()
    for _ in range(4):
        words.insert(rng.randrange(60), rng.choice(RUDE))
    return " ".join(words)


def test_toxicity_on_held_out_documents(spark):
    rows = [(k, rude(k) if k % 5 == 0 else prose(k, 60), None, "", "", "", "", "") for k in range(1500)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1500)] + [(3, None)], "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(frame(spark, rows), labels).withColumn("out", toxicity.held_out()).collect()
    judged = [(r["_score"] >= 0.7, r["doc_id"] % 5 == 0) for r in scored if r["out"]]
    assert len(judged) > 400
    toxic = [a for a, b in judged if b]
    assert sum(toxic) >= 0.5 * len(toxic)  # texts with one insult stay in doubt
    assert not any(a and not b for a, b in judged)


def test_toxicity_of_odd_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = frame(spark)
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(documents())
    assert toxicity.without_toxic(frame(spark, []), labels).count() == 0


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(5)
    junk = [" ".join(rng.choice("### $$$ %%% &&& XX BUY NOW!!! WIN".split()) for _ in range(80)) for _ in range(60)]
    junk += ["buy buy buy now now now cheap cheap cheap " * 20] * 20
    # Menus and glued marks, as crawled text holds them; most of their characters are letters.
    junk += [sep.join(prose(1000 + k, 60).split()) for k, sep in enumerate([" | ", "&&& ", "### ", " * "] * 20)]
    good = [prose(k, 120) for k in range(700)]
    rows = [(k, t, None, "", "", "", "", "") for k, t in enumerate(good + junk)]
    scores = {r["doc_id"]: r["kept"] for r in quality.quality_scores(frame(spark, rows), train_rows=500).collect()}
    assert sum(scores[k] for k in range(700)) >= 693
    assert sum(scores[k] for k in range(700, 780)) <= 8 and sum(scores[k] for k in range(780, 860)) <= 8
    assert quality.quality_scores(frame(spark)).count() == len(documents())
    assert quality.quality_scores(frame(spark, [])).count() == 0


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k: k + 5]) for k in range(len(words) - 4)]
    seen: dict = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    inside = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def test_compression_rules_count_like_plain_python(spark):
    rows = documents() + [
        (900, "a b c d e f g h i j a b c d e\nx y ü # * <b>\nx y ü # * <b>\n \n", None, "", "", "", "", ""),
        (901, "w " * 9, None, "", "", "", "", ""), (902, "w " * 5000, None, "", "", "", "", ""), (903, "a b c d e a b c d", None, "", "", "", "", ""),
        (904, "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/ ", k=9000)), None, "", "", "", "", ""),
    ]
    got = {r["doc_id"]: r for r in quality_rules.compression_rules(frame(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain_counts(text), text
        assert not (r["kept"] and r["base_failed"])
    assert not got[904]["kept"] and got[904]["base_failed"] is False  # incompressible
    assert sum(r["kept"] for r in got.values()) >= 40
    assert quality_rules.compression_rules(frame(spark, [])).count() == 0


def random_words(seed: int, size: int, letters: str) -> str:
    """Random characters in words, made up for the test."""
    rng, text = random.Random(seed), ""
    while len(text) < size:
        text += "".join(rng.choices(letters, k=rng.randint(3, 12))) + " "
    return text[:size]


def test_random_characters_are_rejected_at_every_length():
    packer, rng = zstandard.ZstdCompressor(level=3), random.Random(7)

    def kept(text: str) -> bool:
        return quality_rules.judge(text, packer)[6]

    mixed = string.ascii_letters + string.digits + "+/"
    for size in (120, 150, 200, 201, 300, 500, 1000, 1001, 2000, 4000, 4001, 8000, 16000, 16001, 40000):
        assert not any(kept(random_words(seed, size, mixed)) for seed in range(20)), size
    for size in (1500, 4000, 8000, 40000):
        assert not kept(random_words(1, size, string.ascii_lowercase + string.digits)), size
    syllables = [a + b for a in "b d f g k l m n p r s t v st tr".split() for b in "a e i o u an er".split()]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000)]
    good = " ".join(vocabulary[int(3000 * rng.random() ** 3)] for _ in range(9000))
    assert all(kept(good[:size]) for size in (80, 150, 300, 1000, 2000, 4000, 8000, 16000, 40000))
    parts = [random_words(k, 4096, mixed) if k % 5 < 3 else good[4096 * k: 4096 * (k + 1)] for k in range(10)]
    assert not kept("".join(parts))


CHINESE = (
    "春天来了，公园里的花都开了。孩子们在草地上奔跑，老人们坐在长椅上聊天。远处的湖面上有几只小船，慢慢地划向对岸。昨天晚上下了一场雨，空气变得非常清新。"
    "我们决定带上午饭，到山脚下的村庄去走一走。路上遇见一位卖茶的农民，他说今年的收成比去年好得多。他的女儿在城里读大学，每个月回家一次。"
    "村口有一座石桥，据说已经有三百年的历史。桥下的水很浅，可以看见鱼在石头之间游动。下午我们参观了当地的博物馆，里面陈列着古代的陶器、铜镜和书信。"
    "讲解员告诉我们，这个地区从前是重要的贸易中心，商人们从这里把丝绸运往西方。傍晚的时候，太阳落到山后，天空变成了橙色和紫色。")


def test_chinese_prose_is_kept_at_every_length():
    packer = zstandard.ZstdCompressor(level=3)
    phrases = CHINESE.replace("，", "， ").replace("。", "。 ")
    for end in range(120, len(phrases) + 1, 20):
        assert quality_rules.judge(phrases[:end], packer)[6], end
