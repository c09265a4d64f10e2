"""Sanitize uploaded images for display: fix orientation, downscale, flatten transparency and strip metadata."""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snagmill.functions import png
from snagmill.functions.expressions import first_match
from snagmill.live.submissions import IMAGE_DATA_URL_PATTERN, IntakePolicy, parse_posts
from snagmill.operators.joins import top_n_per_key, join_dimension
from snagmill.runtime import materialize

MAX_SIDE = 1280
MAX_PIXELS = 20_000_000
BACKGROUND_RGB = (0x17, 0x15, 0x1F)
ACCEPTED, INVALID = "accepted", "invalid"

_SANITIZED_SCHEMA = """upload string, verdict string, width int, height int, new_width int, new_height int,
    mime string, sha256 string, content binary"""
_ORIENTATION_TAG = 0x0112


def extract_image_uploads(requests: DataFrame) -> DataFrame:
    """Extract the image field from form posts. It is null if missing or if the body is not a JSON object."""
    return parse_posts(requests.select("request_id", "body")).selectExpr(
        "request_id", "image_url AS image"
    )


def sanitize_uploads(
    uploads: DataFrame, policy: IntakePolicy, background: Sequence[int] = BACKGROUND_RGB
) -> DataFrame:
    """Return a sanitized PNG or a rejection reason for each request in (request_id, image as a data URL).

    The verdict is the first of 'absent', 'format', 'too_large' and 'invalid' that applies, else 'accepted'.
    Transparent pixels are composited over ``background``. A JPEG or WebP upload fails the job if Pillow
    is missing on the executors, so that a valid image is not rejected over a missing dependency. Duplicate
    images are decoded once, and each task shuffles only one copy.
    """
    rejection_rules = {
        "absent": "url IS NULL",
        "format": "NOT well_formed",
        "too_large": f"length(image) > {policy.max_image_bytes}",
        INVALID: "image IS NULL",
    }
    decoded_df = uploads.select(
        "request_id",
        F.col("image").alias("url"),
        F.col("image").rlike(IMAGE_DATA_URL_PATTERN).alias("well_formed"),
        F.expr("try_to_binary(substring_index(image, ',', -1), 'base64') AS image"),
    )
    validated_df = decoded_df.withColumn(
        "refusal", first_match(rejection_rules)
    ).selectExpr("request_id", "refusal", "IF(refusal IS NULL, image, NULL) AS image")
    keyed_df = materialize(
        validated_df.selectExpr("*", "nvl(refusal, sha2(image, 256)) AS upload")
    )
    unique_images_df = top_n_per_key(
        keyed_df.where("refusal IS NULL"), ["upload"], ["request_id"]
    )
    sanitized_df = materialize(
        _sanitize_images(unique_images_df.select("upload", "image"), background)
    )
    unique_requests_df = top_n_per_key(
        keyed_df.drop("image"), ["request_id"], ["refusal", "upload"]
    )
    return join_dimension(
        unique_requests_df, sanitized_df, ["upload"], hot_in=keyed_df
    ).selectExpr(
        "request_id",
        "nvl(refusal, verdict) AS verdict",
        *sanitized_df.drop("upload", "verdict").columns,
    )


def _sanitize_images(images: DataFrame, background: Sequence[int]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_SANITIZED_SCHEMA))

    def sanitize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | sanitize_image(row["image"], background)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return images.mapInArrow(sanitize_batches, _SANITIZED_SCHEMA)


def sanitize_image(
    data: bytes, background: Sequence[int] = BACKGROUND_RGB
) -> dict[str, Any]:
    try:
        image = _decode_image(data)
    except png.BrokenImage:
        return {"verdict": INVALID}
    pixels = _downscale(
        _apply_orientation(
            _flatten_alpha(image, background), _read_exif_orientation(image.exif)
        )
    )
    content = png.encode(pixels)
    return {
        "verdict": ACCEPTED,
        "width": image.pixels.shape[1],
        "height": image.pixels.shape[0],
        "new_width": pixels.shape[1],
        "new_height": pixels.shape[0],
        "mime": "image/png",
        "sha256": hashlib.sha256(content).hexdigest(),
        "content": content,
    }


def _decode_image(data: bytes) -> png.Picture:
    """Decode an image based on its magic bytes, ignoring the declared MIME type."""
    if not (data.startswith(b"\xff\xd8\xff") or data[:4] + data[8:12] == b"RIFFWEBP"):
        return png.decode(data, MAX_PIXELS)
    try:
        from PIL import Image
    except ImportError as error:
        raise RuntimeError(
            "install Pillow on the executors to take JPEG and WebP uploads"
        ) from error
    try:
        with Image.open(io.BytesIO(data)) as image:
            if image.width * image.height > MAX_PIXELS:
                raise png.TooManyPixels(f"{image.width} x {image.height} pixels")
            rgba = np.asarray(image.convert("RGBA"))
            return png.Picture(
                rgba[..., :3],
                rgba[..., 3],
                image.info.get("exif", b"").removeprefix(b"Exif\0\0"),
            )
    except (OSError, Image.DecompressionBombError) as error:
        raise png.BrokenImage(str(error)) from error


def _flatten_alpha(image: png.Picture, background: Sequence[int]) -> np.ndarray:
    if image.alpha is None:
        return image.pixels
    alpha = image.alpha[..., None].astype(np.uint16)
    return (
        (image.pixels * alpha + np.uint16(background) * (255 - alpha) + 127) // 255
    ).astype(np.uint8)


def _read_exif_orientation(exif: bytes) -> int:
    """Return the Exif orientation (1-8), defaulting to 1 (upright) if it is missing or unreadable."""
    byte_order = "<" if exif.startswith(b"II") else ">"
    try:
        (ifd_offset,) = struct.unpack_from(f"{byte_order}I", exif, 4)
        for entry_idx in range(
            struct.unpack_from(f"{byte_order}H", exif, ifd_offset)[0]
        ):
            tag, _, _, value = struct.unpack_from(
                f"{byte_order}HHIH", exif, ifd_offset + 2 + 12 * entry_idx
            )
            if tag == _ORIENTATION_TAG and 1 <= value <= 8:
                return value
    except struct.error:
        return 1
    return 1


def _apply_orientation(pixels: np.ndarray, orientation: int) -> np.ndarray:
    if orientation >= 5:
        pixels = pixels.transpose(1, 0, 2)
    if orientation in (2, 3, 6, 7):
        pixels = pixels[:, ::-1]
    return pixels[::-1] if orientation in (3, 4, 7, 8) else pixels


def _downscale(pixels: np.ndarray) -> np.ndarray:
    """Downscale an image to fit `MAX_SIDE` with a box filter, rounding dimensions half up. Never upscales."""
    longest_side = max(pixels.shape[:2])
    if longest_side <= MAX_SIDE:
        return pixels
    new_shape = [
        max(1, (2 * size * MAX_SIDE + longest_side) // (2 * longest_side))
        for size in pixels.shape[:2]
    ]
    row_edges, col_edges = (
        np.arange(side + 1) * size // side
        for size, side in zip(pixels.shape, new_shape)
    )
    box_sums = np.add.reduceat(
        np.add.reduceat(pixels, row_edges[:-1], 0, np.uint32), col_edges[:-1], 1
    )
    return (
        (box_sums / np.outer(np.diff(row_edges), np.diff(col_edges))[..., None])
        .round()
        .astype(np.uint8)
    )
