"""Reading delimited and plain-text files into DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrox.session import run_dir

# The house-listing CSV: 81 columns in file order. A typed CSV binds by position, so the
# header line's own names are not used.
HOUSE_SALES_DDL = (
    "id BIGINT, ms_sub_class FLOAT, ms_zoning STRING, lot_frontage FLOAT, lot_area FLOAT, "
    "street STRING, alley STRING, lot_shape STRING, land_contour STRING, utilities STRING, "
    "lot_config STRING, land_slope STRING, neighborhood STRING, condition1 STRING, "
    "condition2 STRING, bldg_type STRING, house_style STRING, overall_qual FLOAT, "
    "overall_cond FLOAT, year_built FLOAT, year_remod_add FLOAT, roof_style STRING, "
    "roof_matl STRING, exterior1st STRING, exterior2nd STRING, mas_vnr_type STRING, "
    "mas_vnr_area STRING, exter_qual STRING, exter_cond STRING, foundation STRING, "
    "bsmt_qual STRING, bsmt_cond STRING, bsmt_exposure STRING, bsmt_fin_type1 STRING, "
    "bsmt_fin_sf1 FLOAT, bsmt_fin_type2 STRING, bsmt_fin_sf2 FLOAT, bsmt_unf_sf FLOAT, "
    "total_bsmt_sf FLOAT, heating STRING, heating_qc STRING, central_air STRING, "
    "electrical STRING, first_flr_sf FLOAT, second_flr_sf FLOAT, low_qual_fin_sf FLOAT, "
    "gr_liv_area FLOAT, bsmt_full_bath FLOAT, bsmt_half_bath FLOAT, full_bath FLOAT, "
    "half_bath FLOAT, bedroom_abv_gr FLOAT, kitchen_abv_gr FLOAT, kitchen_qual STRING, "
    "tot_rms_abv_grd FLOAT, functional STRING, fireplaces FLOAT, fireplace_qu STRING, "
    "garage_type STRING, garage_yr_blt FLOAT, garage_finish STRING, garage_cars FLOAT, "
    "garage_area FLOAT, garage_qual STRING, garage_cond STRING, paved_drive STRING, "
    "wood_deck_sf FLOAT, open_porch_sf FLOAT, enclosed_porch FLOAT, three_ssn_porch FLOAT, "
    "screen_porch FLOAT, pool_area FLOAT, pool_qc STRING, fence STRING, misc_feature STRING, "
    "misc_val FLOAT, mo_sold FLOAT, yr_sold FLOAT, sale_type STRING, sale_condition STRING, "
    "sale_price FLOAT"
)




def csv_scan_typed(spark: SparkSession, path: str, schema: str | StructType = HOUSE_SALES_DDL,
                   null_token: str = "NA") -> DataFrame:
    """A headed CSV read under a fixed schema; ``null_token`` is null in every column."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", null_token)
            .option("mode", "PERMISSIVE").csv(path))


def csv_scan_named(spark: SparkSession, path: str, names: list[str], sample_ratio: float = 1.0) -> DataFrame:
    """A headerless CSV: every line is a row, the given names, inferred types.

    Empty fields are null, ``NaN`` is a double. Inference reads the files once more
    (``sample_ratio`` of them); supply a schema through :func:`csv_scan_typed` when
    the types are known.
    """
    df = (spark.read.option("header", False).option("inferSchema", True)
          .option("samplingRatio", sample_ratio).option("nanValue", "NaN").csv(path))
    df = df.select(*[F.col(f.name).cast("bigint") if f.dataType.typeName() in ("integer", "short", "byte")
                     else F.col(f.name) for f in df.schema.fields])
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)} in {path}")
    return df.toDF(*names)


def csv_scan_inferred(spark: SparkSession, path: str, sample_ratio: float = 1.0,
                      wide_integers: bool = True) -> DataFrame:
    """A headed CSV: names from the first line, types inferred from the values.

    With ``wide_integers`` inferred integer columns are BIGINT, so the type does not
    depend on the magnitudes that happen to be in the file.
    """
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("samplingRatio", sample_ratio).option("nanValue", "NaN").csv(path))
    if wide_integers:
        df = df.select(*[F.col(f.name).cast("bigint") if f.dataType.typeName() in ("integer", "short", "byte")
                         else F.col(f.name) for f in df.schema.fields])
    return df


def text_scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: source_file (name without
    folder), line_no (1-based) and line (without its ``\\n``; a ``\\r`` stays).

    Files are read as splittable line input, so a large file is spread over many
    tasks. A line's number is its position within its split plus the lines of the
    earlier splits of the same file. Splits depend on the executors there are, so the
    files are read once, into a copy in the shared folder that both steps use.
    """
    copy = f"{run_dir(spark, 'text-lines')}/raw"
    (spark.read.option("lineSep", "\n").text(path)
     .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("source_file"),
             F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_rid"),
             F.col("value").alias("line")).write.parquet(copy))
    raw = spark.read.parquet(copy)
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(splits, ["_path", "_block"])
    line_no = F.col("_before") + (F.col("_rid") - F.col("_first")) + 1
    return lines.select("source_file", line_no.cast("int").alias("line_no"), "line")
