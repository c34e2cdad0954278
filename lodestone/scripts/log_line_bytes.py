"""Emit ``host<TAB>size`` for every access-log line that starts like grammar A.

Reads lines from standard input and writes one output line per match. The
match is anchored at the start of the line only, so a line may carry extra
fields after the size. Lines that do not match produce nothing.
"""

import re
import sys

_NS = "[^ \\t\\n\\x0B\\f\\r]"
PATTERN = re.compile(
    "^(" + _NS + "+) (" + _NS + "+) (" + _NS + "+) "
    "\\[([A-Za-z0-9_:/]+[ \\t\\n\\x0B\\f\\r][+-][0-9]{4})\\] "
    '"(.+?)" ([0-9]{3}) ([0-9]+)',
    re.DOTALL,
)


def main() -> None:
    out = sys.stdout
    for raw in sys.stdin.buffer:
        line = raw.decode("utf-8", errors="surrogateescape")
        if line.endswith("\n"):
            line = line[:-1]
        m = PATTERN.match(line)
        if m:
            out.write(f"{m.group(1)}\t{m.group(7)}\n")


if __name__ == "__main__":
    main()
