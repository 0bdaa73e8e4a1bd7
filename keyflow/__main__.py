import sys

from keyflow.cli import main

sys.exit(main())
