import pyarrow as pa
from pyspark import cloudpickle

from candela.llm.words import NON_SPACE, slices, words


def test_functions_travel_without_tables_of_earlier_texts():
    text = next(slices(pa.array(["one two " * 400_000]), 1 << 30))
    assert len(words(text, NON_SPACE).hash) == 800_000
    assert len(cloudpickle.dumps(words)) < 50_000
    sent = cloudpickle.loads(cloudpickle.dumps(words))
    assert (sent(text, NON_SPACE).hash == words(text, NON_SPACE).hash).all()
