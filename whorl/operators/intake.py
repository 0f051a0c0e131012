"""Image intake: checksum lists, stem pairing, sidecar metadata and loading.

A checksum list names each scanned image (``.png``) and its metadata sidecar
(``.txt``), one ``<md5>  <path>`` line per file, with paths relative to the
parent of the list's own folder. Files of one stem form one image record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whorl.functions.columns import strip_control

PNG_SIGNATURE = "89504E470D0A1A0A"  # the 8-byte PNG file signature, in hex
PNG_IEND = "0000000049454E44AE426082"  # the 12-byte closing IEND chunk, in hex


def read_manifest(lines: DataFrame) -> DataFrame:
    """Each kept list line as a listed file: checksum and resolved path.

    Lines are stripped of \\x00-\\x20; empty and '#' lines are dropped. The path
    is the list's root (its location minus the last two segments), '/', and the
    last token with '/' runs collapsed and leading './' removed.
    """
    line = strip_control("line")
    kept = lines.select("line_id", "manifest", line.alias("_l")).where(
        (F.length("_l") > 0) & ~F.col("_l").startswith("#"))
    entry = F.regexp_replace(F.regexp_replace(F.substring_index("_l", " ", -1), "/+", "/"), "^(\\./)+", "")
    root = F.regexp_extract("manifest", "^(.*)/[^/]*/[^/]*$", 1)
    return kept.select("line_id", "manifest",
                       F.lower(F.substring_index("_l", " ", 1)).alias("checksum"),
                       F.concat(root, F.lit("/"), entry).alias("path"))


def _extension(path: Column) -> Column:
    return F.regexp_extract(path, "(\\.[^./]*)$", 1)


def pair_files(listed: DataFrame) -> DataFrame:
    """One row per stem: its listed image and sidecar paths and checksums.

    The extension is the last '.' of the last segment onward, so dotted folders
    stay inside the stem. Repeated lines collapse in the partial aggregation.
    """
    ext = _extension(F.col("path"))
    typed = (listed.select("path", "checksum", ext.alias("ext"))
             .where(F.col("ext").isin(".png", ".txt"))
             .withColumn("stem", F.expr("substring(path, 1, length(path) - length(ext))")))
    is_png, is_txt = F.col("ext") == ".png", F.col("ext") == ".txt"
    return typed.groupBy("stem").agg(
        F.min(F.when(is_png, F.col("path"))).alias("png_path"),
        F.min(F.when(is_txt, F.col("path"))).alias("txt_path"),
        F.min(F.when(is_png, F.col("checksum"))).alias("png_checksum"),
        F.min(F.when(is_txt, F.col("checksum"))).alias("txt_checksum"),
    ).withColumn("complete", F.col("png_path").isNotNull() & F.col("txt_path").isNotNull())


def keep_existing(pairs: DataFrame, image_files: DataFrame, sidecar_files: DataFrame) -> DataFrame:
    """Complete stems with whether each of their two files exists."""
    images = image_files.select(F.col("path").alias("png_path"), F.lit(True).alias("png_exists"))
    sidecars = sidecar_files.select(F.col("path").alias("txt_path"), F.lit(True).alias("txt_exists"))
    checked = (pairs.where("complete").select("stem", "png_path", "txt_path")
               .join(images, "png_path", "left").join(sidecars, "txt_path", "left")
               .na.fill(False, ["png_exists", "txt_exists"]))
    return checked.select("stem", "png_exists", "txt_exists",
                          (F.col("png_exists") & F.col("txt_exists")).alias("kept"))


def _sidecar_parts(text: Column) -> dict[str, Column]:
    raw = F.split(text, "\n")
    n_lines = F.size(raw) - F.when(text.endswith("\n"), 1).otherwise(0)
    lines = [F.regexp_replace(F.get(raw, i), "\r$", "") for i in range(3)]
    has_sep = [F.coalesce(F.instr(l, ": ") > 0, F.lit(False)) for l in lines]
    values = [strip_control(F.get(F.split(l, ": "), 1)) for l in lines]
    non_empty = [F.coalesce(F.length(v) > 0, F.lit(False)) for v in values]
    return dict(n_lines=n_lines, has_sep=has_sep, values=values, non_empty=non_empty)


def read_metadata(sidecars: DataFrame) -> DataFrame:
    """Gender, pattern class and history from each sidecar's first three lines.

    Keys are ignored; a line's value is the text after its first ': ' up to the
    next ': ', stripped. Invalid sidecars (fewer than three lines, a missing
    separator or an empty value) get ``valid`` false and null fields.
    """
    p = _sidecar_parts(F.col("text"))
    valid = (p["n_lines"] >= 3) & p["has_sep"][0] & p["has_sep"][1] & p["has_sep"][2] \
        & p["non_empty"][0] & p["non_empty"][1] & p["non_empty"][2]
    valid = F.coalesce(valid, F.lit(False))
    names = ["gender", "pattern_class", "history"]
    return sidecars.select("path", *[F.when(valid, v).alias(n) for v, n in zip(p["values"], names)],
                           valid.alias("valid"))


def sidecar_validation(sidecars: DataFrame) -> DataFrame:
    """Invalid sidecars with the first reason: empty, short, no_separator or no_value."""
    p = _sidecar_parts(F.col("text"))
    reason = (F.when(F.length(strip_control("text")) == 0, "empty")
              .when(p["n_lines"] < 3, "short")
              .when(~(p["has_sep"][0] & p["has_sep"][1] & p["has_sep"][2]), "no_separator")
              .when(~(p["non_empty"][0] & p["non_empty"][1] & p["non_empty"][2]), "no_value"))
    return (sidecars.select("path", reason.alias("reason"), p["n_lines"].cast("int").alias("n_lines"))
            .where(F.col("reason").isNotNull()))


def load_candidates(pairs: DataFrame, image_files: DataFrame, sidecar_files: DataFrame) -> DataFrame:
    """Every stem with why it cannot load (null ``reason`` when it can) and its values.

    Joins carry only paths, flags and metadata; the image bytes join last, and
    only for stems that load.
    """
    images = image_files.select(F.col("path").alias("png_path"), F.lit(True).alias("_png"))
    meta = read_metadata(sidecar_files).select(F.col("path").alias("txt_path"), F.lit(True).alias("_txt"),
                                               "gender", "pattern_class", "history", "valid")
    joined = pairs.join(images, "png_path", "left").join(meta, "txt_path", "left")
    reason = (F.when(~F.col("complete"), "missing_entry")
              .when(F.col("_png").isNull() | F.col("_txt").isNull(), "missing_file")
              .when(~F.col("valid"), "bad_sidecar"))
    return joined.withColumn("reason", reason)


def load_images(candidates: DataFrame, image_files: DataFrame) -> DataFrame:
    """Image records of the stems that load, with their bytes as listed."""
    ok = candidates.where(F.col("reason").isNull())
    content = image_files.select(F.col("path").alias("png_path"), F.col("content").alias("png"))
    return ok.join(content, "png_path").select(
        F.col("stem").alias("image_id"), "gender", "pattern_class", "history", "png", "png_checksum")


def load_rejects(candidates: DataFrame) -> DataFrame:
    """Stems that do not load, with the first reason."""
    return candidates.where(F.col("reason").isNotNull()).select("stem", "reason")


def verify_manifest_checksums(listed: DataFrame, image_files: DataFrame, sidecar_files: DataFrame) -> DataFrame:
    """Listed checksums compared with the MD5 of the files' bytes."""
    actual = (image_files.select("path", F.md5("content").alias("actual"))
              .unionByName(sidecar_files.select("path", F.md5(F.encode("text", "UTF-8")).alias("actual"))))
    return (listed.select("path", "checksum").distinct().join(actual, "path")
            .select("path", "checksum", "actual", (F.col("checksum") == F.col("actual")).alias("ok")))


def orphan_files(listed: DataFrame, image_files: DataFrame, sidecar_files: DataFrame) -> DataFrame:
    """Image and sidecar files that no checksum list mentions."""
    files = (image_files.select("path", F.lit("image").alias("kind"))
             .unionByName(sidecar_files.select("path", F.lit("sidecar").alias("kind"))))
    return files.join(listed.select("path"), "path", "left_anti")


def image_format_check(image_files: DataFrame) -> DataFrame:
    """Each image file as 'png', 'truncated', 'empty' or 'not_png', with its size header."""
    c = F.col("content")
    n = F.octet_length(c)
    status = (F.when(n == 0, "empty")
              .when(F.hex(F.substring(c, 1, 8)) != PNG_SIGNATURE, "not_png")
              .when(F.hex(F.substring(c, -12, 12)) != PNG_IEND, "truncated")
              .otherwise("png"))

    def be32(pos: int) -> Column:
        return F.conv(F.hex(F.substring(c, pos, 4)), 16, 10).cast("bigint")

    header = F.col("status").isin("png", "truncated") & (F.col("length") >= 24)
    checked = image_files.select("path", status.alias("status"), n.cast("bigint").alias("length"),
                                 be32(17).alias("_w"), be32(21).alias("_h"))
    return checked.select("path", "status", F.when(header, F.col("_w")).alias("width"),
                          F.when(header, F.col("_h")).alias("height"), "length")


def duplicate_images(image_files: DataFrame) -> DataFrame:
    """Identical non-empty image bytes stored under more than one path.

    Phase one groups small (path, md5, sha-256, length) rows; only paths whose
    hashes repeat go on to phase two, which groups their bytes exactly, so the
    image bytes of unique files are never shuffled.
    """
    files = image_files.where(F.octet_length("content") > 0)
    digests = files.select("path", F.md5("content").alias("content_md5"),
                           F.sha2("content", 256).alias("_sha"), F.octet_length("content").alias("_n"))
    repeated = (digests.groupBy("content_md5", "_sha", "_n").agg(F.count("*").alias("_c"))
                .where(F.col("_c") >= 2).select("content_md5", "_sha", "_n"))
    candidates = digests.join(repeated, ["content_md5", "_sha", "_n"], "left_semi").select("path")
    exact = files.join(candidates, "path", "left_semi").groupBy("content").agg(
        F.count("*").alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths"))
    return exact.where(F.col("n_files") >= 2).select(F.md5("content").alias("content_md5"), "n_files", "paths")


def card_of(image_id: Column) -> tuple[Column, Column]:
    """(card, impression) of an image id: the last segment's first character is the
    impression, and the id without it is the card."""
    card = F.regexp_replace(image_id, "(^|/)[^/]([^/]*)$", "$1$2")
    impression = F.regexp_extract(image_id, "(?:^|/)([^/])[^/]*$", 1)
    return card, impression


def impression_conflicts(images: DataFrame) -> DataFrame:
    """Cards whose two impressions disagree on gender or pattern class."""
    card, impression = card_of(F.col("image_id"))
    tagged = images.select(card.alias("card"), impression.alias("imp"), "gender", "pattern_class")
    is_f, is_s = F.col("imp") == "f", F.col("imp") == "s"
    agg = tagged.groupBy("card").agg(
        F.count(F.when(is_f, 1)).alias("_nf"), F.count(F.when(is_s, 1)).alias("_ns"),
        F.max(F.when(is_f, F.struct("gender", "pattern_class"))).alias("_f"),
        F.max(F.when(is_s, F.struct("gender", "pattern_class"))).alias("_s"))
    pairs = agg.where((F.col("_nf") == 1) & (F.col("_ns") == 1))
    differ = (~F.col("_f.gender").eqNullSafe(F.col("_s.gender"))
              | ~F.col("_f.pattern_class").eqNullSafe(F.col("_s.pattern_class")))
    return pairs.where(differ).select("card", F.col("_f.gender").alias("f_gender"),
                                      F.col("_s.gender").alias("s_gender"),
                                      F.col("_f.pattern_class").alias("f_class"),
                                      F.col("_s.pattern_class").alias("s_class"))


def class_distribution(images: DataFrame) -> DataFrame:
    """Loaded images per (gender, pattern_class)."""
    return images.groupBy("gender", "pattern_class").agg(F.count("*").alias("n_images"))


def preview_images(images: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest image ids in code-point order, ranked."""
    from pyspark.sql import Window

    top = images.select("image_id").orderBy("image_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("image_id")).cast("int").alias("rank"), "image_id")
