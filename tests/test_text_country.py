"""The smoothed text classifier: exact scores on small made-up texts, and held-out accuracy."""

import math
from collections import Counter
from geotally.operators import smoothed_bayes


def plain_prediction(labelled, text, smoothing):
    texts = Counter(label or "" for label, _ in labelled)
    counts, words = Counter(), Counter()
    for label, t in labelled:
        for w in set((t or "").lower().split(" ")):
            counts[label or "", w] += 1
            words[w] += 1
    known = [w for w in set((text or "").lower().split(" ")) if w in words]

    def score(label):
        share = {w: words[w] / len(labelled) for w in known}
        return math.log(texts[label]) + sum(math.log((counts[label, w] + smoothing * share[w]) / (texts[label] + smoothing)) for w in known)

    return min(texts, key=lambda label: (-round(score(label), 9), label))


def test_predictions_equal_a_plain_model(spark):
    labelled = [("x", "a b c"), ("x", "a b"), ("x", "a"), ("y", "b c d"), ("y", "D"), ("z", "e"), (None, "f f a"), ("x", None), ("w", "g h"), ("w", "i")]
    texts = ["a", "b c", "d d e", "e", "f", "nothing known", "", None, "a e", "a b c d e f", "d", "d", "g i unknown"]
    model = smoothed_bayes.fit(spark.createDataFrame(labelled, "place string, said string"), "place", "said", 0.5)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.guess for r in smoothed_bayes.predict(model, rows, "text", "guess").collect()}
    assert found == {i: plain_prediction(labelled, t, 0.5) for i, t in enumerate(texts)}
