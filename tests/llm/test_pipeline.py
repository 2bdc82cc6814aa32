"""The corpus pipeline from documents to packed sequences, on documents made up here."""

import random
from collections import defaultdict

import corpus_pipeline

WORDS = [a + b + c for a in ["ba", "co", "di", "fu", "lo"] for b in ["ra", "ne", "ti", "mo"] for c in ["", "n", "st", "r"]]


def test_pipeline_drops_toxic_texts_and_copies_and_packs_the_rest(spark, tmp_path):
    rng = random.Random(9)

    def prose(n):
        words = [rng.choice(WORDS) for _ in range(n)]
        return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, n, 9)) + "."
    # Made-up insults stand in every fourth text.
    texts = [prose(rng.randint(80, 160)) + (" You grok blarg snee." if i % 4 == 0 else "") for i in range(400)]
    copies = [texts[1]] * 6 + [texts[2] + " Once more."] * 3 + [None, "", "too short"]
    rows = [(i, t, "en", f"s{i % 2}", None, 1, 1.0) for i, t in enumerate(texts + copies)] + [(None, texts[3], "en", None, None, 1, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies long, target double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert not {i for i in kept if i is not None and i < 400 and i % 4 == 0}
    clean = {i for i in range(400) if i % 4}
    assert len(clean & kept) > 0.8 * len(clean)
    assert len(kept & {1, *range(400, 406)}) <= 1 and len(kept & {2, 406, 407, 408}) <= 1 and len(kept & {3, None}) <= 1
    assert not kept & {409, 410, 411}
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 4096
