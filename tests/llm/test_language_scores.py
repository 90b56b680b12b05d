"""Each text is judged alone, whatever stands before and behind it. The words are made up."""

from __future__ import annotations

import random

from crease.llm import language_id


def test_neighbours_do_not_change_a_score(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(500)]
    rows = [(n, word, "xy"[word[0] < "d"]) for n, word in enumerate(words)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))

    def scores(texts):
        scored = language_id.score_texts(texts, model)
        return dict(zip(texts, zip(scored["lang_pred"], scored["score"].round(9), strict=True), strict=True))

    alone = {word: scores([word])[word] for word in words}
    for _ in range(3):
        rng.shuffle(words)
        assert scores(words) == alone
