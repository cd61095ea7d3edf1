"""CLI commands: thin wrappers that resolve paths and names and call the library's jobs."""

from cabrank.cli.commands import analytics, ingest, questions, streams, tables, tips

COMMANDS = tuple(
    command
    for module in (questions, ingest, analytics, tables, tips, streams)
    for command in module.COMMANDS
)
