"""File trees read with Spark's binary-file source; PNG decoding agrees with Spark's image source."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from pulmo.operators import linking
from pulmo.sources import files as file_src
from pulmo.sources import png
from pulmo.sources.tables import FILES


def test_tree_reader_and_decoder_agree_with_image_source(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rng = np.random.default_rng(12)
    imgs = {}
    for folder in ("images_001/images", "images_002/images"):
        os.makedirs(os.path.join(root, folder))
        for k in range(3):
            img = rng.integers(0, 256, size=(5 + k, 7), dtype=np.uint8)
            p = os.path.join(root, folder, f"0000000{k}_000.png")
            with open(p, "wb") as fh:
                fh.write(png.encode_png(img))
            imgs[p] = img
    # A stray file that is not an image, made up for the test.
    with open(os.path.join(root, "images_001", "Thumbs.db"), "wb") as fh:
        fh.write(b"\x00\x01\x02")
    tree = file_src.read_file_tree(spark, root)
    assert tree.schema == FILES
    assert tree.count() == 7
    catalog = linking.image_catalog(tree).collect()
    assert len(catalog) == 6 and {r["folder"] for r in catalog} == {"images_001", "images_002"}
    ours = {r["path"]: r for r in png.images(png.decode_png_files(tree)).collect()}
    assert set(ours) == set(imgs)
    spark_imgs = (spark.read.format("image").option("dropInvalid", True).load(
        os.path.join(root, "images_*/images/*.png"))
        .select(F.regexp_replace("image.origin", "^file:(//)?", "").alias("path"), "image.height", "image.width",
                "image.nChannels", "image.data").collect())
    assert len(spark_imgs) == 6
    for r in spark_imgs:
        mine = ours[r["path"]]
        assert (mine["height"], mine["width"], r["nChannels"]) == (r["height"], r["width"], 1)
        assert mine["pixels"] == list(np.frombuffer(bytes(r["data"]), dtype=np.uint8))
        assert mine["pixels"] == list(imgs[r["path"]].ravel())
