from collections import Counter

import pyarrow as pa

from tests.llm.corpus import table
from tillwatch.llm.training import SampleLimit, draw_sample


def test_sample_is_bounded_balanced_deduplicated_and_deterministic(spark):
    class_sizes = {"common": 5_000, "middling": 1_000, "rare": 10}
    rows = [
        (f"{label[0]}{i:09d}", label)
        for label, count in class_sizes.items()
        for i in range(count)
    ]
    rows += [rows[-1]] * 500 + [("unlabelled", None), ("x" * 5_000, "too long")]
    examples_df = table(spark, rows, text=pa.string(), label=pa.string())

    sample = draw_sample(examples_df, SampleLimit(texts=1_000, text_bytes=4_100))
    label_counts = Counter(sample["label"].to_pylist())
    assert len(set(sample["text"].to_pylist())) == len(sample) == 410
    assert (
        label_counts["rare"] == 10
        and 160 < label_counts["common"] < 240
        and label_counts.keys() == class_sizes.keys()
    )
    assert sample == draw_sample(
        examples_df.repartition(5), SampleLimit(texts=1_000, text_bytes=4_100)
    )
    assert len(draw_sample(examples_df, SampleLimit(texts=7))) == 7
