"""Discovery, parsing, validation and dependency resolution for dataset specs."""
