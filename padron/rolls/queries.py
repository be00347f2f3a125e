"""Jobs for the 1895 census rolls. Each reads the ``roll_lines`` table in ``data_dir`` unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.folders import Location
from padron.inbox.layouts import write_rejected_files
from padron.rolls import families, households, kinship, names, repeats
from padron.session import resolve_output_folder
from padron.sources.files import read_inbox
from padron.sources.rolls import ROLLS_FOLDER, scan_rolls
from padron.sources.tables import read_table


def _read_roll_lines(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, "roll_lines")


def _read_rolls(spark: SparkSession, data_dir: Location) -> families.Rolls:
    return families.Rolls.of(_read_roll_lines(spark, data_dir))


def roll_csv_scan(
    spark: SparkSession, data_dir: Location, output_dir: Location | None = None
) -> DataFrame:
    """Read CSV rolls from individual files or the ``roll_files`` table, preserving line order.

    ``data_dir`` may also be a single CSV file of any size. Rejected files are listed in ``output_dir``.
    """
    scan_result = scan_rolls(read_inbox(spark, data_dir, "roll_files", ROLLS_FOLDER))
    write_rejected_files(
        scan_result.files.filter("reason IS NOT NULL"),
        resolve_output_folder(spark, output_dir, "roll_csv_scan"),
    )
    return scan_result.lines


def roll_name_split(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Split each name into given name and surname, and convert age to a number."""
    return families.split_names(_read_roll_lines(spark, data_dir))


def roll_child_spans(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find each mother and the run of children listed after her."""
    return families.find_child_spans(_read_rolls(spark, data_dir)).drop("declared")


def roll_family_labels(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Infer each person's family name from line order. People with no family get an empty string."""
    return families.label_families(_read_rolls(spark, data_dir)).drop("line_no")


def family_report(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute family size and mean age by roll and family name."""
    return families.compute_family_sizes(_read_rolls(spark, data_dir))


def mother_fertility(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare mothers' declared child counts with the children listed after them, by district and mother's age."""
    return families.summarize_fertility(_read_rolls(spark, data_dir))


def household_reconstruction(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Split the rolls into individual households, keeping unrelated families that share a surname separate."""
    return households.households(_read_rolls(spark, data_dir))


def household_sample(
    spark: SparkSession, data_dir: Location, seed: int = 0
) -> DataFrame:
    """Draw a weighted 5% sample of complete households, stratified by district roll, for detailed analysis."""
    return households.sample_households(_read_rolls(spark, data_dir), seed=seed)


def roll_repeated_pages(
    spark: SparkSession, data_dir: Location, least_lines: int = 5
) -> DataFrame:
    """Find duplicated line ranges, which double-count families, and the position where each first occurs."""
    return repeats.find_repeated_pages(_read_rolls(spark, data_dir), least_lines)


def frequent_surnames(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Find the most frequent surnames, for which the family report merges the most unrelated families."""
    return names.find_frequent_surnames(_read_roll_lines(spark, data_dir))


def marriage_network_rank(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rank surnames by PageRank centrality in the marriage network."""
    return names.compute_marriage_pagerank(_read_rolls(spark, data_dir))


def roll_sex_imputation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict sex from the name, since the family rules miss mothers and husbands whose sex is not recorded."""
    return names.impute_sex(_read_roll_lines(spark, data_dir))


def roll_kinship_inference(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Infer each person's relation to the household head, including widows, infants, stepchildren and servants."""
    return kinship.infer_kinship(_read_rolls(spark, data_dir))


def household_types(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count households by district and type, including widow-headed and extended ones that the family rules miss."""
    return kinship.count_household_types(roll_kinship_inference(spark, data_dir))
