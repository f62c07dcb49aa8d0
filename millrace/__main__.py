"""Run a job from the command line: ``python -m millrace JOB DATA_DIR [name=value ...]``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from millrace import plans
from millrace.session import build_session


def find_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions whose first parameters are ``spark, data_dir``. Searches all plan modules by default."""
    modules = modules or [
        import_module(mod.name)
        for mod in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the named job and show or write its result. Without a job, list them all."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(prog="millrace", description=main.__doc__)
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", nargs="?", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="arguments of the job",
    )
    parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.data_dir is None:
        parser.error("a job needs DATA_DIR")

    result = jobs[args.job](build_session(), args.data_dir, **dict(args.options))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _option(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` option, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
