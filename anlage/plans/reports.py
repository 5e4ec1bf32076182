"""Report and audit jobs over a folder of source tables.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet table per
source (``<root>/<table>.parquet``), and returns a lazy DataFrame. Jobs over
the summary build it first with today's run date; the reports do not read
the dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anlage.operators import audits, grains, observations, reports, samples, summary
from anlage.operators import anatomy, evidence
from anlage.operators.anatomy import ancestor_closure, anatomy_rollup
from anlage.operators.changes import late_change_records as _late
from anlage.operators.changes import preceding_table_changes as _preceding
from anlage.operators import images
from anlage.operators.observations import restrict
from anlage.operators.scores import SAMPLE, sample_scores
from anlage.operators.summary import summary_without_keys
from anlage.sources.catalog import load_sources, read_table

# The summary's 0/1 columns.
FLAGS = ["expressed", "isforgxd", "isrecombinase", "hasimage"]
# Assay-key range of one rebuild batch in the key-range job, half-open.
KEY_RANGE = (1_000_000, 1_001_000)
# Publication whose genes the enrichment report interprets.
GENE_LIST_REFERENCE = 52110
# Word the note search looks for.
NOTE_WORD = "probe"


def _summary(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The keyed summary, for reports that read ``_expression_key``; only the named
    columns are stored on the way."""
    return summary.build_summary(load_sources(spark, root), columns=columns)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    """The summary without keys, for reports that never read them."""
    return summary.summary_without_keys(load_sources(spark, root))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    """Expression per sample, structure and stage, for reports that read no more."""
    return sample_scores(load_sources(spark, root))


def marker_structure_expression(spark: SparkSession, root: str) -> DataFrame:
    return reports.marker_structure_expression(_scores(spark, root))


def marker_stage_expression(spark: SparkSession, root: str) -> DataFrame:
    return reports.marker_stage_expression(_scores(spark, root))


def structure_stage_gene_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.structure_stage_gene_counts(_scores(spark, root))


def structure_stage_gene_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.structure_stage_gene_counts_approx(_scores(spark, root))


def reference_expression_summary(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return reports.reference_expression_summary(summary.summary_without_keys(src), src)


def assay_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return reports.assay_type_breakdown(summary.summary_without_keys(src), src)


def expression_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.expression_conflicts(_rows(spark, root))


def marker_earliest_expression(spark: SparkSession, root: str) -> DataFrame:
    return reports.marker_earliest_expression(_scores(spark, root))


def structure_top_markers(spark: SparkSession, root: str) -> DataFrame:
    return reports.structure_top_markers(_scores(spark, root))


def structure_specific_markers(spark: SparkSession, root: str) -> DataFrame:
    return reports.structure_specific_markers(_scores(spark, root))


def assay_summary_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.assay_summary_row_counts(_summary(spark, root, [*SAMPLE, "expressed"]))


def summary_bucket_key_ranges(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_bucket_key_ranges(_summary(spark, root, []))


def celltype_structure_expression(spark: SparkSession, root: str) -> DataFrame:
    return reports.celltype_structure_expression(_rows(spark, root))


def marker_stage_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.marker_stage_profile(_scores(spark, root))


def strength_combination_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.strength_combination_counts(_rows(spark, root))


def reference_structure_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.reference_structure_coverage(_rows(spark, root))


def genotype_expression_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.genotype_expression_summary(_rows(spark, root))


def recombinase_structure_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.recombinase_structure_activity(_rows(spark, root))


def image_coverage_by_reference(spark: SparkSession, root: str) -> DataFrame:
    return reports.image_coverage_by_reference(_rows(spark, root))


def marker_expression_breadth(spark: SparkSession, root: str) -> DataFrame:
    return reports.marker_expression_breadth(_scores(spark, root))


def mixed_branch_assays(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return reports.mixed_branch_assays(summary.summary_without_keys(src), src)


def assays_without_summary_rows(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return reports.assays_without_summary_rows(summary.summary_without_keys(src), src)


def summary_grain_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_grain_check(_summary(spark, root, [*summary.GRAIN, *FLAGS]))


def insitu_grain_expression(spark: SparkSession, root: str) -> DataFrame:
    return grains.insitu_grain_expression(load_sources(spark, root))


def insitu_grain_notes(spark: SparkSession, root: str) -> DataFrame:
    return grains.insitu_grain_notes(load_sources(spark, root))


def gel_grain_expression(spark: SparkSession, root: str) -> DataFrame:
    return grains.gel_grain_expression(load_sources(spark, root))


def insitu_grain_expression_key_range(spark: SparkSession, root: str) -> DataFrame:
    return grains.insitu_grain_expression(restrict(load_sources(spark, root), key_range=KEY_RANGE))


def insitu_observation_extract(spark: SparkSession, root: str) -> DataFrame:
    return observations.insitu_observation_extract(load_sources(spark, root))


def gel_observation_extract(spark: SparkSession, root: str) -> DataFrame:
    return observations.gel_observation_extract(load_sources(spark, root))


def assay_branch_routing(spark: SparkSession, root: str) -> DataFrame:
    routed = summary.branch_routing(read_table(spark, root, "assay_changes"), load_sources(spark, root))
    return routed.select("_assay_key", "known", "branch")


def genotype_has_driver(spark: SparkSession, root: str) -> DataFrame:
    return samples.genotype_has_driver(load_sources(spark, root))


def pane_usable_image(spark: SparkSession, root: str) -> DataFrame:
    return observations.pane_usability(load_sources(spark, root)).select("_imagepane_key", "usable")


def assay_has_image(spark: SparkSession, root: str) -> DataFrame:
    return summary.assay_has_image(load_sources(spark, root))


def sample_classification_flags(spark: SparkSession, root: str) -> DataFrame:
    return samples.sample_classification_flags(load_sources(spark, root))


def sample_gel_lanes(spark: SparkSession, root: str) -> DataFrame:
    return samples.sample_gel_lanes(load_sources(spark, root))


def result_cell_types(spark: SparkSession, root: str) -> DataFrame:
    return observations.result_cell_types(load_sources(spark, root))


def result_image_panes(spark: SparkSession, root: str) -> DataFrame:
    return observations.result_image_panes(load_sources(spark, root))


def assay_reporter_gene(spark: SparkSession, root: str) -> DataFrame:
    return observations.assay_reporter_gene(load_sources(spark, root))


def note_keyword_search(spark: SparkSession, root: str) -> DataFrame:
    return samples.note_keyword_search(load_sources(spark, root), NOTE_WORD)


def duplicate_link_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_link_audit(load_sources(spark, root))


def strength_term_usage(spark: SparkSession, root: str) -> DataFrame:
    return audits.strength_term_usage(load_sources(spark, root))


def extraction_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.extraction_loss_report(load_sources(spark, root))


def source_orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.source_orphan_audit(load_sources(spark, root))


def age_bound_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return audits.age_bound_anomalies(load_sources(spark, root))


def late_change_records(spark: SparkSession, root: str) -> DataFrame:
    return _late(read_table(spark, root, "assay_changes"))


def preceding_table_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change with the latest earlier change of its assay in another table."""
    return _preceding(read_table(spark, root, "assay_changes"))


def marker_pair_shared_structures(spark: SparkSession, root: str) -> DataFrame:
    return reports.marker_pair_shared_structures(_scores(spark, root))


def _part_of(spark: SparkSession, root: str) -> DataFrame:
    return ancestor_closure(read_table(spark, root, "voc_termedge"), "_child_term_key", "_parent_term_key")


def expression_anatomy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Expression per structure and stage, counting that in any of its parts."""
    return anatomy_rollup(_scores(spark, root), _part_of(spark, root))


def whole_part_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Samples without expression in a structure, but with it in a part."""
    return anatomy.whole_part_conflicts(_scores(spark, root), _part_of(spark, root))


def driver_allele_activity(spark: SparkSession, root: str) -> DataFrame:
    """Samples tested and active per driver allele and structure."""
    src = load_sources(spark, root)
    return anatomy.driver_allele_activity(summary_without_keys(src), observations.driver_alleles(src), _part_of(spark, root))


def gene_expression_calls(spark: SparkSession, root: str) -> DataFrame:
    """One expression call per gene, structure and stage from all samples."""
    return evidence.gene_expression_calls(_scores(spark, root), _part_of(spark, root))


def outvoted_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples that most others of the gene at overlapping ages contradict."""
    return evidence.outvoted_samples(_scores(spark, root))


def anatomy_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Where the genes of one publication are expressed more often than others."""
    src = load_sources(spark, root)
    listed = src.gxd_assay.where(F.col("_refs_key") == GENE_LIST_REFERENCE)
    return evidence.anatomy_enrichment(sample_scores(src), listed, _part_of(spark, root))


def expression_image_index(spark: SparkSession, root: str) -> DataFrame:
    """Genes and structures that each usable image shows."""
    return images.expression_image_index(load_sources(spark, root))
