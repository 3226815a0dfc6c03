"""DuckDB statements of what the deterministic queries return, used as test oracles.

Each ``<name>.sql`` file in this folder states one result over the export
tables (registered as views under their table names). A first line
``-- uses: a, b`` names other statements it reads; they are prepended as
common table expressions, dependencies first.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))

# Characters U+0000 to U+0020, as a DuckDB expression, for trimming records.
CONTROL_AND_SPACE_SQL = "(" + " || ".join(f"chr({i})" for i in range(33)) + ")"

# The fraction at which the registered sample query draws genes.
SAMPLE_FRACTION = 0.5

# Queries whose result the statements state exactly.
EXACT = [
    "scan_fasta_records", "scan_gene_file", "scan_exon_file", "quarantine_fasta_records", "export_file_summary",
    "load_genes_with_exons", "load_valid_genes", "load_valid_genes_strict", "gene_validation_report",
    "exon_alignment", "orphan_exons", "declared_exons_missing", "duplicate_gene_records", "duplicate_exon_records",
    "exon_ids_shared", "label_mask", "exonic_base_counts", "exon_mask_contribution", "mask_vs_interval_union",
    "mask_segments", "base_composition_by_label", "sequence_composition_per_gene", "chromosome_summary",
    "frame_label_balance_by_gene_length", "sample_genes", "split_genes", "gene_frames", "gene_counts",
    "frame_counts", "split_summary", "conflicting_frames", "position_token_counts", "exon_frames",
    "fit_sequence_indexer", "index_frames", "index_frames_skip", "index_frames_given_vocabulary",
    "index_frames_fixed", "label_index", "indexer_params_roundtrip", "indexer_model_roundtrip",
    "skipped_test_frames", "majority_baseline_error", "ingest_gene_lines_stream", "ingest_exon_lines_stream",
    "upsert_valid_genes", "overlapping_genes_and_exons", "find_genes_of_misfiled_exons",
    "repeated_regions",
]

# Statements equal to the query up to floating-point rounding (sums in another order).
APPROXIMATE = ["naive_bayes_model", "naive_bayes_predictions"]


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(HERE, f"{name}.sql")) as f:
        text = f.read()
    first, _, rest = text.partition("\n")
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        text = rest
    text = text.replace("{CTL}", CONTROL_AND_SPACE_SQL).replace("{SAMPLE_FRACTION}", repr(SAMPLE_FRACTION))
    return uses, text.strip().rstrip(";")


def statement(name: str) -> str:
    """The full statement for ``name``, with every relation it uses defined in front."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _read(n)[0]:
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _read(name)[1]
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql() -> dict[str, str]:
    return {name: statement(name) for name in EXACT}
