"""Run a corpus job: ``python -m caseloom.llm JOB INPUT_DIR [options]``."""

from collections.abc import Sequence

from caseloom import cli
from caseloom.llm import jobs

_OPTION_HELP = {
    "output_dir": "where the job stores its results",
    "model_dir": "where the job stores its trees",
    "tokenizer_dir": "the folder of tokenizer files, by default $TOKENIZER_DIR",
    "token_limit": "the most tokens that a document should have",
    "sequence_length": "tokens per sequence",
    "license_dir": "a folder of further licence texts, each named by its identifier",
    "rules": 'JSON with a verdict per rule, such as {"example.org/ads/": "block"}',
    "suffix_file": "the Public Suffix List, to find every host's registered domain",
}


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, cli.build_parser([jobs], _OPTION_HELP, "caseloom.llm"))


if __name__ == "__main__":
    main()
