import sys

from wheeltrack.cli import main

sys.exit(main())
