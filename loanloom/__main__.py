import sys

from loanloom.cli import main

sys.exit(main())
