import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gamesift.llm.packing import pack, pack_sorted, unpack, unpack_sorted

INTEGER_LISTS = st.lists(st.integers(-9, 9) | st.integers(-(1 << 63), (1 << 63) - 1))


@given(INTEGER_LISTS, st.sampled_from([np.int32, np.int64]))
def test_pack_round_trips_integers(values, dtype):
    array = np.array(values, np.int64).astype(dtype)
    assert unpack(pack(array)).tolist() == array.tolist()


@given(INTEGER_LISTS)
def test_pack_sorted_round_trips_arbitrary_deltas(values):
    assert unpack_sorted(
        pack_sorted(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_sparse_sums_compress_to_under_two_bits_per_value():
    sums = np.random.default_rng(0).choice([-1, 0, 0, 0, 0, 1], (1000, 64))
    assert 8 * len(pack(sums)) < 2 * sums.size
