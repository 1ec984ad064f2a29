"""Command-line entry point: `python -m feedmill JOB --input FOLDER [--output FOLDER]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from feedmill.catalog import jobs
from feedmill.session import build_session
from feedmill.sinks.tables import publish

# Keys come from the environment only, because command lines are visible to other users.
_NON_OPTION_PARAMS = ("spark", "data_dir", "output_dir", "key", "new_key")


def main(
    arguments: Sequence[str] | None = None,
    catalog: Mapping[str, Callable] | None = None,
) -> None:
    """Run a job and show its first rows. Jobs with no output tables publish a `result` table."""
    catalog = catalog or jobs()
    job_summaries = (
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in catalog.items()
    )
    parser = argparse.ArgumentParser(
        prog="feedmill",
        description=main.__doc__,
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=catalog, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="folder for all that the job writes")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, as text or JSON",
    )
    args = parser.parse_args(arguments)

    job = catalog[args.job]
    parameters = inspect.signature(job).parameters
    options = {
        name: _value(text)
        for name, _, text in (item.partition("=") for item in args.set)
    }
    if unsupported := [
        name for name in options if name not in parameters or name in _NON_OPTION_PARAMS
    ]:
        parser.error(f"{args.job} cannot be given {', '.join(unsupported)}")
    if "output_dir" in parameters:
        options["output_dir"] = args.output

    result = job(build_session(args.master), args.input, **options)
    if args.output and "output_dir" not in parameters:
        result = publish(result, f"{args.output}/result")
    result.show()


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


if __name__ == "__main__":
    main()
