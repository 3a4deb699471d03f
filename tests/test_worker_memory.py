"""What Python workers keep in memory between batches."""

import pyarrow as pa

from tagwright.session import returning_memory


def held_mb() -> float:
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) for line in status if line.startswith("RssAnon")) / 1024


def test_freed_memory_goes_back_to_the_system():
    before = held_mb()
    for _ in returning_memory(iter(range(2))):
        columns = [pa.array([bytes(100_000)] * 10) for _ in range(200)]
        assert held_mb() - before > 150
        del columns
    assert held_mb() - before < 50
