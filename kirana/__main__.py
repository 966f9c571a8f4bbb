import sys

from kirana.cli import main

sys.exit(main())
