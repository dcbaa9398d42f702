"""Command line: ``python -m tableferry.warehouse [job data_dir]`` lists the jobs or runs one."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from tableferry import build_session, warehouse


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(warehouse.__path__):
        module = import_module(f"{warehouse.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(arguments: Sequence[str] | None = None) -> None:
    """List the jobs with their purposes, or run one and show or save its result."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser("tableferry.warehouse", description=main.__doc__)
    parser.add_argument("job", nargs="?", choices=jobs, metavar="job")
    parser.add_argument(
        "data_dir", nargs="?", help="folder of the warehouse's Parquet tables"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    args = parser.parse_args(arguments)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.data_dir is None:
        parser.error("a job needs the folder of the warehouse's tables")
    result_df = jobs[args.job](build_session(args.job), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    main()
