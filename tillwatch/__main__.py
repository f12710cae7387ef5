"""Command-line interface for running either production step, or any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from tillwatch.jobs import all_jobs
from tillwatch.plans.steps import FEATURE_STEP, TRAINING_STEP, run_step
from tillwatch.plans.training import FULL_MODEL
from tillwatch.session import build_session

_MODEL_OPTIONS = {
    "trees": "number of trees",
    "learning_rate": "weight of each tree",
    "max_leaves": "leaves per tree, rounded to a power of two",
    "bins": "candidate splits per feature",
    "max_fit_rows": "most rows to fit on; all are scored",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, configure logging and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch")
    subparsers = parser.add_subparsers(required=True)

    step_parser = subparsers.add_parser(
        "step", help="build the features (1) or train on them (2)"
    )
    step_parser.set_defaults(command=_run_step)
    step_parser.add_argument("step", type=int, choices=(FEATURE_STEP, TRAINING_STEP))
    step_parser.add_argument(
        "folder", help="where the feature tables and the model are kept"
    )
    step_parser.add_argument(
        "--debug", action="store_true", help="use a seeded tenth of the input"
    )
    step_parser.add_argument(
        "--data-dir", help="step 1: the raw tables, if they are not in the folder"
    )
    step_parser.add_argument(
        "--legacy", action="store_true", help="step 1: use the 32-bit legacy rules"
    )
    for name, description in _MODEL_OPTIONS.items():
        default = getattr(FULL_MODEL, name)
        flag = f"--{name.replace('_', '-')}"
        help_text = f"step 2: {description} ({default})"
        step_parser.add_argument(
            flag, type=type(default), default=default, help=help_text
        )

    job_parser = subparsers.add_parser(
        "job", help="run a job and show the first rows of its result"
    )
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument(
        "name", choices=list(all_jobs()), metavar="name", help="one of: %(choices)s"
    )
    job_parser.add_argument("data_dir", help="the folder of the input tables")
    job_parser.add_argument(
        "--out-dir", help="where the job keeps its tables, if it keeps any"
    )
    job_parser.add_argument(
        "--result", help="store the whole result as Parquet in this new folder"
    )
    return parser


def _run_step(options: argparse.Namespace) -> None:
    run_step(
        build_session(),
        options.folder,
        options.step,
        options.debug,
        data_dir=options.data_dir,
        legacy=options.legacy,
        settings=replace(
            FULL_MODEL, **{name: getattr(options, name) for name in _MODEL_OPTIONS}
        ),
    )


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.name]
    if options.out_dir and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.name} keeps no tables; use --result to store what it returns"
        )
    job_kwargs = {"out_dir": options.out_dir} if options.out_dir else {}
    result_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
