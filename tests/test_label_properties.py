"""Label normalization against a brute-force Python version of the rule, over
generated labels. The alphabet leaves out letters whose case mapping differs
between Java and Python (such as 'ß' and 'İ')."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions.text import normalize_label_expr


def brute_force(text, trim):
    if text is None:
        return "Unknown"
    if trim:
        text = text.strip(" ")
    out, previous = [], " "
    for ch in text.lower():
        out.append(ch.upper() if previous == " " else ch)
        previous = ch
    return "".join(out)


LABELS = st.one_of(st.none(), st.text(alphabet="abcXYZ éÉüÜñÑøØ-\t'", max_size=14))
# Many labels per example, so each example costs one Spark job.
BATCHED = [HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large]


@settings(max_examples=4, deadline=None, suppress_health_check=BATCHED)
@given(st.lists(LABELS, min_size=200, max_size=400))
def test_title_case_matches_brute_force(spark, labels):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(labels)], "i int, s string")
    out = df.select("i", normalize_label_expr("s", True).alias("trimmed"), normalize_label_expr("s", False).alias("kept"))
    for r in out.collect():
        text = labels[r["i"]]
        assert r["trimmed"] == brute_force(text, True), (text, r["trimmed"])
        assert r["kept"] == brute_force(text, False), (text, r["kept"])
