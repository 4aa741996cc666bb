import pyarrow as pa

from tests.memory import peak_bytes
from topicloom.kernels.terms import TermCounter
from topicloom.kernels.words import LongestMatchSplitter


def test_term_counter_peak_memory_is_below_input_size():
    counter = TermCounter(pa.table({"term": ["可可", "牛奶"], "term_id": [1, 0]}))
    results = []
    texts = pa.array(["可可 牛奶 可可 的 " * 100, None, ""] * 4000)
    assert peak_bytes(lambda: results.append(counter(texts))) < texts.nbytes
    empty_vector = {"term_ids": [], "term_counts": []}
    assert (
        results[0].to_pylist()
        == [{"term_ids": [0, 1], "term_counts": [100, 200]}, empty_vector, empty_vector]
        * 4000
    )
    assert counter(texts[:0]).to_pylist() == []


def test_large_batch_segmentation_matches_per_text_results():
    splitter = LongestMatchSplitter(pa.table({"word": ["可可", "牛奶"]}))
    texts = ["可可的牛奶" * 100, None, ""]
    assert (
        splitter(pa.array(texts * 1000)).to_pylist()
        == [" ".join(["可可 的 牛奶"] * 100), None, ""] * 1000
    )
