"""Reading physical plans."""

import re


def find_message_shuffles(plans) -> list[str]:
    """The kind of each shuffle that the texts of server messages reach unsieved and undigested."""
    shuffles, path = {}, []
    for number, line in enumerate("\n".join(plans).splitlines()):
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [*(step for step in path if step[0] < depth), (depth, number, line)]
        if re.search(r"FileScan parquet \[[^]]*message#[^]]*is_deleted#", line):
            for _, at, step in reversed(path):
                if "getbit" in step or "sha2" in step:
                    break
                if exchange := re.search(r"Exchange (hash|range)partitioning", step):
                    shuffles[at] = exchange[1]
    return list(shuffles.values())
