"""All images in these tests, including the corrupted ones, are synthetic."""

import base64
import json
import re
import struct
import sys
import zlib
from dataclasses import replace

import numpy as np
import pytest
from snagmill.images import uploads
from snagmill.plans import live
from tests.helpers import read_rows

RNG = np.random.default_rng(11)


def make_random_pixels(height, width, channels=3):
    return RNG.integers(256, size=(height, width, channels), dtype=np.uint8)


def encode_filtered_scanlines(pixels, filter_types):
    """Encode PNG scanlines byte by byte, cycling through the given filter types."""
    bytes_per_pixel = pixels.shape[2]
    rows = pixels.reshape(len(pixels), -1).tolist()
    scanlines = bytearray()
    for y, row in enumerate(rows):
        filter_type = filter_types[y % len(filter_types)]
        scanlines.append(filter_type)
        for x, value in enumerate(row):
            left, up = row[x - bytes_per_pixel] if x >= bytes_per_pixel else 0, (
                rows[y - 1][x] if y else 0
            )
            upper_left = (
                rows[y - 1][x - bytes_per_pixel] if y and x >= bytes_per_pixel else 0
            )
            paeth = min(
                (left, up, upper_left),
                key=lambda neighbor: abs(left + up - upper_left - neighbor),
            )
            scanlines.append(
                (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
    return bytes(scanlines)


def to_data_url(data: bytes, image_format: str = "png") -> str:
    return f"data:image/{image_format};base64," + base64.b64encode(data).decode()


def test_batch_sanitization_matches_per_image_results(spark, small):
    def sanitize_upload(url: str | None) -> dict:
        if url is None or not re.fullmatch(
            "data:image/(webp|jpeg|png);base64,[A-Za-z0-9+/=]+", url
        ):
            return {"verdict": "absent" if url is None else "format"}
        data = base64.b64decode(url.partition(",")[2])
        return (
            {"verdict": "too_large"}
            if len(data) > 5_000_000
            else uploads.sanitize_image(data)
        )

    expected = {
        row["request_id"]: sanitize_upload(row["image"])
        for row in read_rows(small, "image_uploads")
    }
    actual = live.upload_image_sanitizing(spark, small).toArrow().to_pylist()
    assert len(actual) == len(expected) and len({row["verdict"] for row in actual}) == 5
    for row in actual:
        assert (
            row
            == dict.fromkeys(row)
            | {"request_id": row["request_id"]}
            | expected[row["request_id"]]
        )


def test_missing_decoder_raises_instead_of_rejecting_image(monkeypatch):
    monkeypatch.setitem(sys.modules, "PIL", None)
    with pytest.raises(RuntimeError, match="Pillow"):
        uploads.sanitize_image(b"\xff\xd8\xff\xe0")
