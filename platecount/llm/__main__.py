"""``python -m platecount.llm JOB DATA_DIR RESULT_DIR`` runs a corpus job and writes its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from platecount.llm import jobs
from platecount.session import build_session

JOBS = {
    "best_fit_packing": jobs.best_fit_packing,
    "chat_windows": jobs.chat_windows,
    "embedding_dedup": jobs.embedding_dedup,
    "hamming_top_k": jobs.hamming_top_k,
    "html_extraction": jobs.html_extraction,
    "language_model_scores": jobs.language_model_scores,
    "minhash_dedup": jobs.minhash_dedup,
    "source_mix": jobs.source_mix,
    "substring_dedup": jobs.substring_dedup,
    "toxicity_scores": jobs.toxicity_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    parser = ArgumentParser(
        "platecount.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("result_dir", help="the Parquet folder to create")
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(), arguments.data_dir).write.parquet(
        arguments.result_dir
    )


if __name__ == "__main__":
    main()
