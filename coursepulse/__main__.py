"""Command line: validate sources, build the analytic table, or run everything.

    python -m coursepulse validate <tables>            exit status 1 on any problem
    python -m coursepulse build <tables> <output>      write the analytic table
    python -m coursepulse run <tables> <output>        the full run
"""

from __future__ import annotations

import sys

from coursepulse.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in ("validate", "build", "run"):
        print(__doc__)
        return 2
    spark = build_session(app_name=f"coursepulse-{argv[0]}")
    try:
        if argv[0] == "validate":
            from coursepulse.operators.validation import ValidationFailed, validation_gate
            from coursepulse.plans.validation import database_validation
            report = database_validation(spark, argv[1])
            report.show(truncate=False)
            try:
                return validation_gate(report)
            except ValidationFailed as exc:
                print(exc, file=sys.stderr)
                return 1
        if argv[0] == "build":
            from coursepulse.plans.enrolment import build_analytic_table
            print(build_analytic_table(spark, argv[1], argv[2]).count(), "rows written")
            return 0
        from coursepulse.plans.run import full_run_output
        out = full_run_output(spark, argv[1], argv[2])
        out.report.show(200, truncate=False)
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
