import hashlib

import numpy as np

from curatorium.operators import fingerprint


def _rows(spark, rows):
    return spark.createDataFrame(rows, "title string, width int, height int, pixels array<int>")


def test_hashes_match_direct_computation_and_skip_unreadable(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 256, size=(40, 60))
    brighter = np.clip(base + 3, 0, 255)  # made-up thumbnails: a picture and a slightly brighter copy
    rows = [("a", 60, 40, base.ravel().tolist()), ("b", 60, 40, brighter.ravel().tolist()),
            ("broken", 60, 40, [1, 2, 3]), ("empty", 0, 0, None)]
    got = {r.title: (r.phash, r.dhash) for r in fingerprint.fingerprint_images(_rows(spark, rows)).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"] == (fingerprint.phash(base.astype(float)), fingerprint.dhash(base.astype(float)))
    assert bin((got["a"][0] ^ got["b"][0]) & (2 ** 64 - 1)).count("1") <= 6


def test_dhash_of_left_to_right_ramp_is_all_ones(spark):
    ramp = np.tile(np.arange(90), (80, 1))
    got = fingerprint.fingerprint_images(_rows(spark, [("ramp", 90, 80, ramp.ravel().tolist())])).collect()
    assert got[0].dhash == -1


def test_images_of_one_size_are_hashed_together():
    images = np.random.default_rng(3).integers(0, 256, size=(50, 20, 31)).astype(float)
    assert fingerprint._phashes(images).tolist() == [fingerprint.phash(i) for i in images]
    assert fingerprint._dhashes(images).tolist() == [fingerprint.dhash(i) for i in images]
