"""Entry point for ``python -m tiedmix``."""

import sys

from tiedmix.cli import main

if __name__ == "__main__":
    sys.exit(main())
