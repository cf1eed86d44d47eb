"""One operator's memory at a time."""

from pathlib import Path

from tickerlake.llm.worker_memory import hold, release


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


def test_the_next_operator_releases_what_another_left():
    words, terms = {"a": 1}, {"b": 2}
    hold("words", words.clear)
    hold("words", words.clear)
    assert words
    hold("terms", terms.clear)
    assert not words and terms
    hold("other")
    assert not terms


def test_release_forgets_at_once():
    words = {"a": 1}
    hold("released words", words.clear)
    release()
    assert not words


def test_what_another_left_goes_back_to_the_system():
    blocks = {i: bytes([i % 255 + 1]) * 2000 for i in range(50_000)}
    last = bytes([1]) * 2000  # above the others, so the heap can't just shrink
    hold("blocks", blocks.clear)
    before = resident_mb()
    hold("no blocks")
    assert last and before - resident_mb() > 60
