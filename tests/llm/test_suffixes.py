import numpy as np
import pytest

from rankfold.llm.suffixes import common_prefixes, suffix_array


def shared(a, b):
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


@pytest.mark.parametrize("text", [b"", b"a", b"ba", b"banana", b"mississippi", b"a" * 300, b"ab" * 150, b"\xff\x00\xff\x00\x00", bytes(range(256)) * 2])
def test_order_and_prefixes_match_plain_sorting(text):
    check(text)


def test_random_texts_match_plain_sorting():
    rng = np.random.default_rng(4)
    for n in range(150):
        part = rng.integers(0, 1 + n % 5, 5 + n).astype(np.uint8).tobytes()
        check(part + bytes([9]) + part[n // 3:] + part)


def check(text):
    array = np.frombuffer(text, np.uint8)
    order = suffix_array(array)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    if text:
        before, common = common_prefixes(array, order)
        for a, b in zip(order[:-1], order[1:]):
            assert before[b] == a and common[b] == shared(text[a:], text[b:])
