"""Hadoop filesystems that Spark can read but Arrow cannot. All are backed by local files and need no server."""

import uuid
from urllib.parse import quote_plus


def create_mount_table(spark, **links):
    """Create a session-scoped ViewFs mount table linking each name to a local path, and return its root URI."""
    name = f"store{uuid.uuid4().hex}"
    for mount_point, target in links.items():
        spark.conf.set(
            f"fs.viewfs.mounttable.{name}.link./{mount_point}", target.as_uri()
        )
    return f"viewfs://{name}"


def mounted(spark, folder, _):
    """Return a ViewFs URI for ``folder`` under a single mount point."""
    return f"{create_mount_table(spark, data=folder.parent)}/data/{folder.name}"


def scattered(spark, folder, _):
    """Mount each entry of ``folder`` separately and return the URI of their virtual parent directory."""
    return f"{create_mount_table(spark, **{f'data/{entry.name}': entry for entry in folder.iterdir()})}/data"


def archived(_, folder, scratch):
    """Copy ``folder`` into a Hadoop archive (a single part file plus an index) and return its URI."""
    archive = scratch / f"{uuid.uuid4().hex}.har"
    contents = b""
    index = ""
    for path in (folder, *folder.rglob("*")):
        encoded_path = quote_plus(str(path).removeprefix(str(folder)) or "/")
        metadata = quote_plus(f"{path.stat().st_mtime_ns // 10**6} {0o755} owner group")
        if path.is_dir():
            index += f"{encoded_path} dir {metadata} 0 0 {' '.join(quote_plus(entry.name) for entry in path.iterdir())}\n"
        else:
            index += f"{encoded_path} file part-0 {len(contents)} {path.stat().st_size} {metadata}\n"
            contents += path.read_bytes()
    archive.mkdir()
    (archive / "part-0").write_bytes(contents)
    (archive / "_index").write_text(index)
    (archive / "_masterindex").write_text(f"3\n0 {2**31 - 1} 0 {len(index)}\n")
    return f"har://{archive}"
